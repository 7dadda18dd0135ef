-- uses: ranked_customer_records
WITH edits AS (
    SELECT *
    FROM ranked_customer_records
    WHERE last_updated IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY customer_id, last_updated)
),
openings AS (
    SELECT *
    FROM edits
    QUALIFY [email, segment, city, country] IS DISTINCT FROM
        lag([email, segment, city, country]) OVER (PARTITION BY customer_id ORDER BY last_updated)
)
SELECT customer_id,
       (row_number() OVER by_edit)::INT AS version,
       email, segment, city, country,
       last_updated AS valid_from,
       lead(last_updated) OVER by_edit AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW by_edit AS (PARTITION BY customer_id ORDER BY last_updated)
