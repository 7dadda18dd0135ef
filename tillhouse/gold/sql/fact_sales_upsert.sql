-- uses: fact_sales, silver_orders, stored_sales
WITH merged AS (
    SELECT f.order_id, f.customer_key, f.product_key, f.date_key, f.order_date, f.quantity,
           f.unit_price, f.discount_pct, f.net_amount, f.status,
           s._ingested_at AS delivered_at,
           if(h.order_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM fact_sales f
    JOIN silver_orders s ON s.order_id = f.order_id
    LEFT JOIN order_history h ON h.order_id = f.order_id
    WHERE h.order_id IS NULL OR s._ingested_at >= h.delivered_at
)
SELECT * FROM merged
UNION ALL
SELECT order_id, customer_key, product_key, date_key, order_date, quantity, unit_price,
       discount_pct, net, status, delivered_at, 'kept'
FROM stored_sales
ANTI JOIN merged USING (order_id)
