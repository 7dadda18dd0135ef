-- uses: ingest_orders
SELECT *, row_count > 0 AND null_order_ids = 0 AS passed
FROM (
    SELECT 'landed' AS dataset, count(*) AS row_count, count(*) - count(order_id) AS null_order_ids
    FROM order_feed
    UNION ALL
    SELECT 'bronze', count(*), count(*) - count(order_id) FROM ingest_orders
)
