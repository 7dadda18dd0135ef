WITH marked AS (
    SELECT *, is_current AND customer_id NOT IN (SELECT customer_id FROM crm_customers) AS ends
    FROM prior_dim_customer
)
SELECT customer_key, customer_id, effective_date,
       if(ends, DATE '2024-07-01', expiry_date) AS expiry_date,
       is_current AND NOT ends AS is_current,
       version,
       ends AS expired_now
FROM marked
