-- uses: stored_sales
WITH sales AS (
    SELECT coalesce(category_l1, 'Unknown') AS category_l1,
           order_day - DATE '2022-01-01' AS t,
           sum(net) AS net
    FROM stored_sales
    LEFT JOIN prior_dim_product USING (product_id)
    WHERE order_year IN (2022, 2023)
    GROUP BY ALL
),
series AS (
    SELECT category_l1, t,
           coalesce(net, 0) AS y,
           (avg(t) OVER weekday)::DECIMAL(5, 1) AS mean_t,
           avg(coalesce(net, 0)) OVER weekday AS mean_y
    FROM (SELECT category_l1, unnest(range(730)) AS t FROM sales GROUP BY category_l1)
    LEFT JOIN sales USING (category_l1, t)
    WINDOW weekday AS (PARTITION BY category_l1, t % 7)
),
fits AS (
    SELECT *,
           (sum((t - mean_t) * y) OVER category)::DOUBLE / sum((t - mean_t) ** 2) OVER category
               AS daily_trend
    FROM series
    WINDOW category AS (PARTITION BY category_l1)
)
SELECT category_l1,
       DATE '2022-01-01' + ahead::INT AS forecast_date,
       mean_y + daily_trend * (ahead - mean_t) AS predicted_net,
       daily_trend
FROM fits
JOIN range(730, 758) r(ahead) ON t = ahead % 7
