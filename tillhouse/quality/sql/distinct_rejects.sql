-- uses: rejected_orders
SELECT order_id, customer_id, order_date, product_id, quantity, unit_price, discount_pct,
       shipping_address, status,
       count(*) AS copies,
       min(_ingested_at) AS first_delivered_at,
       max(_ingested_at) AS last_delivered_at
FROM rejected_orders
GROUP BY ALL
