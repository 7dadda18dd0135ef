-- uses: judged_order_records
SELECT _ingestion_date,
       coalesce(_reject_reason, 'valid') AS outcome,
       count(*) AS row_count,
       count(DISTINCT _file_name) AS file_count
FROM judged_order_records
WHERE origin = 'feed'
GROUP BY ALL
