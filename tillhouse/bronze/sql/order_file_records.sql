-- The records of the order files, split into their fields f, without headers and empty records.
SELECT file_name, record_text,
       max(delivered_at) OVER (PARTITION BY file_name) AS delivered_at,
       [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
FROM order_csv
WHERE file_name LIKE 'orders%.csv'
QUALIFY record_text <> ''
    AND record_no > min(record_no) FILTER (record_text <> '') OVER (PARTITION BY file_name)
