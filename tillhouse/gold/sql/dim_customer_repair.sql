-- uses: silver_customers
WITH placed AS (
    SELECT *,
           row_number() OVER history AS place,
           lead(effective_date) OVER history AS next_start,
           lead(version) OVER history > version::BIGINT + 1 AS precedes_lost_version,
           next_start IS NULL AND (bool_or(is_current) OVER (PARTITION BY customer_id)
               OR customer_id IN (SELECT customer_id FROM silver_customers)) AS is_open
    FROM prior_dim_customer
    WINDOW history AS (PARTITION BY customer_id
                       ORDER BY effective_date, expiry_date, version, customer_key)
),
ended AS (
    SELECT *,
           CASE
               WHEN is_open THEN DATE '2099-12-31'
               WHEN precedes_lost_version THEN next_start
               ELSE least(next_start, greatest(effective_date, expiry_date))
           END AS ends
    FROM placed
)
SELECT customer_key, customer_id, effective_date, ends AS expiry_date, is_open AS is_current,
       place::INT AS version,
       ends <> e.expiry_date OR is_open <> e.is_current OR place <> e.version AS repaired
FROM ended e
