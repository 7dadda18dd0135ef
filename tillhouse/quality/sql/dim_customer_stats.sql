SELECT customer_id,
       count(*) AS total_rows,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (NOT is_current) AS historical_rows,
       coalesce(max(version), 0) AS max_version,
       coalesce(max(customer_key), 0) AS max_key
FROM prior_dim_customer
GROUP BY ROLLUP (customer_id)
