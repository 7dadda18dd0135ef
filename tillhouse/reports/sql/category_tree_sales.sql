-- uses: stored_sales, category_paths
WITH RECURSIVE subtrees (root, member) AS (
    SELECT category_id, category_id FROM product_categories
    UNION
    SELECT root, category_id FROM subtrees JOIN product_categories ON parent_id = member
)
SELECT c.category_id, category_name, top_category_id, depth,
       count(DISTINCT p.product_id) AS product_count,
       count(order_id) AS order_count,
       coalesce(sum(net), 0) AS net_amount
FROM product_categories c
LEFT JOIN category_paths USING (category_id)
JOIN subtrees ON root = c.category_id
LEFT JOIN product_catalog p ON p.category_id = member
LEFT JOIN stored_sales o ON o.product_id = p.product_id
GROUP BY ALL
