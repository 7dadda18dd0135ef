-- uses: order_file_records, judged_order_records
WITH files AS (
    SELECT file_name,
           count(f) AS records_read,
           count(*) FILTER (len(f) <> 9) AS records_corrupt,
           avg((len(f) <> 9)::INT) AS corrupt_share
    FROM (SELECT DISTINCT file_name FROM order_csv WHERE file_name LIKE 'orders%.csv')
    LEFT JOIN order_file_records USING (file_name)
    GROUP BY file_name
)
SELECT file_name, records_read, records_corrupt,
       count(_reject_reason) AS records_invalid,
       count(_file_name) - count(_reject_reason) AS records_valid,
       corrupt_share
FROM files
LEFT JOIN judged_order_records ON _file_name = file_name AND origin = 'file'
GROUP BY ALL
