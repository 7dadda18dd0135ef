-- uses: stored_sales, current_customers
SELECT (row_number() OVER (ORDER BY sum(net) DESC, customer_id))::INT AS place,
       customer_id, full_name, segment,
       count(*) AS order_count,
       sum(net) AS net_amount
FROM stored_sales
LEFT JOIN current_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, full_name, segment
QUALIFY place <= 10
