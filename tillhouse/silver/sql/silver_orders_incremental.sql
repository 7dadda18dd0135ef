-- uses: typed_order_records, silver_orders
WITH firsts AS (
    SELECT order_id, min(_ingested_at) AS first_seen
    FROM typed_order_records
    WHERE origin = 'feed'
    GROUP BY order_id
)
SELECT s.*,
       1 + (first_seen >= DATE '2024-06-01')::INT + (first_seen >= DATE '2024-07-01')::INT
           AS first_run,
       1 + (_ingested_at >= DATE '2024-06-01')::INT + (_ingested_at >= DATE '2024-07-01')::INT
           AS last_run
FROM silver_orders s
JOIN firsts USING (order_id)
