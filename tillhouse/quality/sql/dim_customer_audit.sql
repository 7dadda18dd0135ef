WITH versions AS (
    SELECT *,
           count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_rows,
           row_number() OVER history AS place,
           max(expiry_date) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS covered
    FROM prior_dim_customer
    WINDOW history AS (PARTITION BY customer_id ORDER BY effective_date, expiry_date, customer_key)
),
offences AS (
    SELECT customer_id, customer_key,
           unnest([
               CASE WHEN current_rows = 0 THEN 'no_current' END,
               CASE WHEN current_rows > 1 AND is_current THEN 'several_current' END,
               CASE WHEN expiry_date <= effective_date THEN 'empty_interval' END,
               CASE WHEN effective_date < covered THEN 'overlap' END,
               CASE WHEN effective_date > covered THEN 'gap' END,
               CASE WHEN version <> place THEN 'version_sequence' END
           ]) AS violation
    FROM versions
)
SELECT customer_id, violation, count(*) AS offending_rows, min(customer_key) AS first_key
FROM offences
WHERE violation IS NOT NULL
GROUP BY ALL
