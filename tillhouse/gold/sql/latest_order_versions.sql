-- Stored and Silver orders together, each in its later delivery.
-- uses: stored_sales, silver_orders
WITH versions AS (
    SELECT order_id, customer_id, product_id, order_date, date_key, quantity, gross, discount, net,
           delivered_at, false AS from_silver
    FROM stored_sales
    UNION ALL
    SELECT order_id, customer_id, product_id, order_date, order_date_key, quantity, gross_amount,
           discount_amount, net_amount, _ingested_at, true
    FROM silver_orders
)
SELECT *
FROM versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC, from_silver DESC) = 1
