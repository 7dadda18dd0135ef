-- uses: stored_sales
WITH described AS (
    SELECT o.*,
           coalesce(segment, 'Unknown') AS segment,
           coalesce(country, 'Unknown') AS country,
           coalesce(category_l1, 'Unknown') AS category_l1
    FROM stored_sales o
    LEFT JOIN prior_dim_customer USING (customer_key)
    LEFT JOIN prior_dim_product USING (product_key)
)
SELECT grouping(order_year, segment, country, category_l1)::INT AS grouping_level,
       order_year, segment, country, category_l1,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(net) AS net_amount,
       count(DISTINCT customer_id) AS buyers
FROM described
GROUP BY CUBE (order_year, segment, country, category_l1)
HAVING count(*) > 0
