-- uses: fact_sales_upsert, dim_customer_merge, dim_product_merge
WITH amounts AS (
    SELECT *,
           quantity::DECIMAL(19, 0) * unit_price AS gross,
           round(gross - net_amount, 2) AS discount,
           round(net_amount, 2) AS net
    FROM fact_sales_upsert
)
SELECT date_key, count(*) AS order_count, sum(quantity)::BIGINT AS units,
       sum(gross)::DECIMAL(28, 2) AS gross_amount,
       sum(discount)::DECIMAL(28, 2) AS discount_amount,
       sum(net)::DECIMAL(28, 2) AS net_amount
FROM amounts
WHERE date_key BETWEEN 20200101 AND 20301231
  AND customer_key IN (SELECT customer_key FROM dim_customer_merge UNION SELECT -1)
  AND product_key IN (SELECT product_key FROM dim_product_merge UNION SELECT -1)
  AND length(order_id) <= 50
  AND abs(discount) < 100000000
  AND greatest(abs(gross), abs(net)) < 10000000000
GROUP BY date_key
