-- uses: silver_orders
SELECT order_date_key AS date_key,
       coalesce(status, 'unknown') AS status,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(net_amount) AS net_amount
FROM silver_orders
GROUP BY ALL
