-- uses: stored_sales
SELECT coalesce(segment, 'Unknown') AS segment,
       count(*) AS order_count,
       sum(net) AS net_amount,
       sum(net)::DOUBLE / count(*) AS average_order_value
FROM stored_sales
LEFT JOIN prior_dim_customer USING (customer_key)
GROUP BY ALL
