-- uses: stored_sales
SELECT sales_date,
       count(DISTINCT customer_id) FILTER (sales_date = order_day) AS active_1,
       count(DISTINCT customer_id) FILTER (sales_date - order_day < 7) AS active_7,
       count(DISTINCT customer_id) FILTER (sales_date - order_day < 30) AS active_30,
       count(DISTINCT customer_id) AS active_90
FROM (SELECT DISTINCT order_day AS sales_date FROM stored_sales)
JOIN stored_sales ON order_day BETWEEN sales_date - 89 AND sales_date
GROUP BY sales_date
