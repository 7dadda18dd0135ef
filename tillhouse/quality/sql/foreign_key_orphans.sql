-- uses: stored_sales
WITH orphans (dimension_name, missing_key, order_id) AS (
    SELECT 'customer', customer_key, order_id
    FROM stored_sales ANTI JOIN prior_dim_customer USING (customer_key)
    UNION ALL
    SELECT 'product', product_key, order_id
    FROM stored_sales ANTI JOIN prior_dim_product USING (product_key)
    UNION ALL
    SELECT 'date', date_key, order_id
    FROM stored_sales WHERE date_key NOT BETWEEN 20200101 AND 20301231
)
SELECT dimension_name, missing_key, count(*) AS order_count, min(order_id) AS first_order_id
FROM orphans
WHERE missing_key <> -1
GROUP BY ALL
