-- Each category that reaches a top category, with the names on the way down from it.
WITH RECURSIVE paths AS (
    SELECT category_id, category_id AS top_category_id, 0 AS depth, [category_name] AS names
    FROM product_categories
    WHERE parent_id IS NULL
    UNION ALL
    SELECT c.category_id, top_category_id, depth + 1, list_append(names, c.category_name)
    FROM paths
    JOIN product_categories c ON c.parent_id = paths.category_id
)
SELECT * FROM paths
