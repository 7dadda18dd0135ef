-- uses: stored_sales
SELECT month_start,
       count(*) AS order_count,
       sum(net) AS net_amount,
       sum(net)::DOUBLE / count(*) AS average_order_value,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (month_start = first_month) AS new_buyers,
       sum(discount)::DOUBLE / nullif(sum(gross), 0)::DOUBLE AS discount_rate,
       count(*) FILTER (status = 'cancelled') / count(*) AS cancelled_share
FROM (SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS first_month FROM stored_sales)
GROUP BY month_start
