SELECT product_key,
       left(product_id, 50) AS product_id,
       left(product_name, 255) AS product_name,
       left(brand, 100) AS brand,
       left(category_l1, 100) AS category_l1,
       left(category_l2, 100) AS category_l2,
       left(category_l3, 100) AS category_l3,
       list_price, cost_price, is_active, launch_date,
       coalesce(
           length(d.product_id) > 50
           OR length(d.product_name) > 255
           OR greatest(length(d.brand), length(d.category_l1)) > 100
           OR greatest(length(d.category_l2), length(d.category_l3)) > 100,
           false
       ) AS was_cut
FROM prior_dim_product d
UNION ALL
SELECT -1, 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, false
WHERE -1 NOT IN (SELECT product_key FROM prior_dim_product)
