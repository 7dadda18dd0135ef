-- uses: stored_sales
WITH products AS (
    SELECT month_start, coalesce(category_l1, 'Unknown') AS category_l1, product_id,
           sum(quantity)::BIGINT AS units, sum(net) AS net_amount
    FROM stored_sales
    LEFT JOIN prior_dim_product USING (product_id)
    GROUP BY ALL
)
SELECT month_start, category_l1,
       (row_number() OVER (shelf ORDER BY net_amount DESC, product_id))::INT AS place,
       product_id, units, net_amount,
       net_amount::DOUBLE / nullif(sum(net_amount) OVER shelf, 0)::DOUBLE AS category_share
FROM products
WINDOW shelf AS (PARTITION BY month_start, category_l1)
QUALIFY place <= 5
