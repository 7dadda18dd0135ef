-- uses: dim_customer_merge, fact_sales
SELECT customer_key, customer_id, version, is_current,
       count(order_id) AS order_count,
       coalesce(sum(net_amount), 0) AS net_amount
FROM (SELECT customer_key FROM dim_customer_merge UNION SELECT -1)
LEFT JOIN dim_customer_merge USING (customer_key)
LEFT JOIN fact_sales USING (customer_key)
GROUP BY ALL
