-- uses: judged_order_records
WITH days AS (
    SELECT unnest(generate_series(
               min(delivered_at)::DATE, max(delivered_at)::DATE, INTERVAL 1 DAY
           ))::DATE AS ingestion_date
    FROM order_feed
)
SELECT ingestion_date,
       count(DISTINCT _file_name) AS file_count,
       count(_file_name) AS records_read,
       count(_file_name) - count(_reject_reason) AS records_valid,
       count(_reject_reason) AS records_invalid,
       100 * records_valid / nullif(records_read, 0) AS valid_pct,
       100 * records_invalid / nullif(records_read, 0) AS invalid_pct
FROM days
LEFT JOIN judged_order_records ON _ingestion_date = ingestion_date AND origin = 'feed'
GROUP BY ingestion_date
