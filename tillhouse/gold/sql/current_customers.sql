-- The current stored version of each customer.
SELECT *
FROM prior_dim_customer
WHERE is_current
QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
