-- uses: stored_sales
SELECT customer_id, month_start,
       count(*) AS order_count,
       sum(net) AS net_amount,
       (sum(count(*)) OVER so_far)::BIGINT AS lifetime_orders,
       sum(sum(net)) OVER so_far AS lifetime_value
FROM stored_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id, month_start
WINDOW so_far AS (PARTITION BY customer_id ORDER BY month_start)
