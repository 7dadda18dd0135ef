-- uses: ingest_orders, silver_orders
WITH delays AS (
    SELECT order_date_key, net_amount, first_day - order_date::DATE AS delay
    FROM silver_orders
    JOIN (
        SELECT trim(order_id, ' ') AS order_id, min(_ingestion_date) AS first_day
        FROM ingest_orders
        GROUP BY ALL
    ) USING (order_id)
)
SELECT order_date_key AS date_key,
       count(*) AS order_count,
       count(*) FILTER (delay > 1) AS late_orders,
       coalesce(sum(net_amount) FILTER (delay > 1), 0) AS late_net_amount,
       max(delay)::INT AS max_delay_days,
       (order_count - late_orders) / order_count AS on_time_share
FROM delays
GROUP BY order_date_key
