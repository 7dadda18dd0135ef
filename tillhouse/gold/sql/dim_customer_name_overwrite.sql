-- uses: silver_customers
WITH corrected AS (
    SELECT d.*,
           coalesce(s.first_name, d.first_name) AS new_first,
           coalesce(s.last_name, d.last_name) AS new_last,
           new_first IS DISTINCT FROM d.first_name OR new_last IS DISTINCT FROM d.last_name
               AS renamed
    FROM prior_dim_customer d
    LEFT JOIN silver_customers s ON s.customer_id = CASE WHEN is_current THEN d.customer_id END
)
SELECT customer_key, customer_id, new_first AS first_name, new_last AS last_name,
       if(renamed, concat_ws(' ', new_first, new_last), full_name) AS full_name,
       is_current, version, renamed
FROM corrected
