-- uses: silver_products
WITH compared AS (
    SELECT coalesce(s.product_id, d.product_id) AS product_id,
           CASE
               WHEN d.product_id IS NULL THEN 'added'
               WHEN s.product_id IS NULL THEN 'removed'
               ELSE 'changed'
           END AS change_type,
           CASE WHEN change_type = 'changed' THEN concat_ws(',',
               CASE WHEN s.product_name IS DISTINCT FROM d.product_name THEN 'product_name' END,
               CASE WHEN s.brand IS DISTINCT FROM d.brand THEN 'brand' END,
               CASE WHEN s.list_price IS DISTINCT FROM d.list_price THEN 'list_price' END,
               CASE WHEN s.cost_price IS DISTINCT FROM d.cost_price THEN 'cost_price' END,
               CASE WHEN s.is_active IS DISTINCT FROM d.is_active THEN 'is_active' END
           ) END AS changed_columns,
           d.list_price AS old_list_price,
           s.list_price AS new_list_price
    FROM silver_products s
    FULL JOIN prior_dim_product d ON d.product_id = s.product_id
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
