-- uses: ranked_customer_records
WITH states AS (
    SELECT r.*, pull.day
    FROM (SELECT DISTINCT customer_id, fetched_at::DATE AS day FROM crm_customers) pull
    JOIN ranked_customer_records r
        ON r.customer_id = pull.customer_id AND r._ingested_at::DATE <= pull.day
    QUALIFY preference = min(preference) OVER (PARTITION BY pull.customer_id, pull.day)
),
openings AS (
    SELECT *
    FROM states
    QUALIFY [email, segment, city, country] IS DISTINCT FROM
        lag([email, segment, city, country]) OVER (PARTITION BY customer_id ORDER BY day)
),
versions AS (
    SELECT *, row_number() OVER by_day AS version, lead(day) OVER by_day AS next_day
    FROM openings
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY day)
)
SELECT row_number() OVER (ORDER BY day, version > 1, customer_id) AS customer_key,
       customer_id, first_name, last_name, full_name, email, segment, city, country, full_address,
       registration_date,
       day AS effective_date,
       coalesce(next_day, DATE '2099-12-31') AS expiry_date,
       next_day IS NULL AS is_current,
       version::INT AS version
FROM versions
