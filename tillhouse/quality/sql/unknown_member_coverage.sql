-- uses: stored_sales
WITH checked AS (
    SELECT *,
           customer_key <> -1 AND customer_key IN (SELECT customer_key FROM prior_dim_customer)
               AS has_customer,
           product_key <> -1 AND product_key IN (SELECT product_key FROM prior_dim_product)
               AS has_product
    FROM stored_sales
)
SELECT month_start,
       count(*) AS order_count,
       count(*) - count(customer_id) AS guest_orders,
       count(customer_id) FILTER (NOT has_customer) AS unknown_customer_orders,
       count(*) FILTER (NOT has_product) AS unknown_product_orders,
       sum(net) AS net_amount,
       coalesce(sum(net) FILTER (has_customer AND has_product), 0) AS covered_net_amount,
       covered_net_amount::DOUBLE / nullif(net_amount, 0)::DOUBLE AS coverage
FROM checked
GROUP BY month_start
