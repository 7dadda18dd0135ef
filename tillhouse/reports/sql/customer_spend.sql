-- Recency, frequency and spend of each customer.
-- uses: stored_sales
SELECT customer_id,
       (DATE '2024-01-01' - max(order_day))::INT AS recency_days,
       count(*) AS order_count,
       sum(net) AS net_amount
FROM stored_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
