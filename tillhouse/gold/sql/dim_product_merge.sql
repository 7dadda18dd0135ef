-- uses: silver_products, category_paths
SELECT coalesce(
           d.product_key,
           (SELECT coalesce(max(product_key), 0) FROM prior_dim_product)
               + row_number() OVER (PARTITION BY d.product_key IS NULL ORDER BY s.product_id)
       ) AS product_key,
       s.product_id, s.product_name, s.brand,
       names[1] AS category_l1, names[2] AS category_l2, names[3] AS category_l3,
       s.list_price, s.cost_price, s.is_active,
       s.created_at::DATE AS launch_date
FROM silver_products s
LEFT JOIN prior_dim_product d USING (product_id)
LEFT JOIN category_paths USING (category_id)
UNION ALL
SELECT * FROM prior_dim_product ANTI JOIN silver_products USING (product_id)
