-- uses: stored_sales, fact_sales_as_of, current_customers
WITH places AS (
    SELECT country, city, net, true AS is_then
    FROM stored_sales JOIN fact_sales_as_of USING (order_id)
    UNION ALL
    SELECT country, city, net, false
    FROM stored_sales LEFT JOIN current_customers USING (customer_id)
)
SELECT coalesce(country, 'Unknown') AS country,
       coalesce(city, 'Unknown') AS city,
       count(*) FILTER (is_then) AS orders_then,
       coalesce(sum(net) FILTER (is_then), 0) AS net_then,
       count(*) FILTER (NOT is_then) AS orders_now,
       coalesce(sum(net) FILTER (NOT is_then), 0) AS net_now
FROM places
GROUP BY ALL
