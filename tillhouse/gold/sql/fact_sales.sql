-- uses: silver_orders, dim_customer_merge, dim_product_merge
WITH customers AS (
    SELECT customer_id, max(customer_key) AS customer_key
    FROM dim_customer_merge
    WHERE is_current
    GROUP BY customer_id
)
SELECT coalesce(customer_key, -1) AS customer_key,
       coalesce(product_key, -1) AS product_key,
       order_date_key AS date_key,
       order_id, quantity, unit_price, discount_pct, discount_amount, gross_amount, net_amount,
       (net_amount * 0.08)::DECIMAL(28, 8) AS tax_amount,
       order_date, order_year, order_month, status
FROM silver_orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN dim_product_merge USING (product_id)
