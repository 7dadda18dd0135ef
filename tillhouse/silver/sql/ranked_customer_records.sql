-- Every Bronze customer record in standard spelling. Among a customer's, preference 1 is the best.
-- uses: ingest_customers
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY last_updated DESC NULLS LAST, _ingested_at DESC, first_name DESC NULLS LAST,
                        last_name DESC NULLS LAST, email DESC NULLS LAST, segment DESC NULLS LAST,
                        street DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                        registration_date DESC NULLS LAST
           ) AS preference
    FROM ingest_customers
),
words AS (
    SELECT * EXCLUDE (first_name, last_name, city, country),
           string_split(
               lower(trim(COLUMNS(['first_name', 'last_name', 'city', 'country']), ' ')), ' '
           ) AS '\0'
    FROM ranked
),
spelled AS (
    SELECT * REPLACE (
        array_to_string([upper(w[1]) || w[2:] FOR w IN first_name], ' ') AS first_name,
        array_to_string([upper(w[1]) || w[2:] FOR w IN last_name], ' ') AS last_name,
        array_to_string([upper(w[1]) || w[2:] FOR w IN city], ' ') AS city,
        array_to_string([upper(w[1]) || w[2:] FOR w IN country], ' ') AS country
    )
    FROM words
)
SELECT customer_id, first_name, last_name,
       concat_ws(' ', first_name, last_name) AS full_name,
       lower(trim(email, ' ')) AS email,
       CASE WHEN segment IN ('Gold', 'Silver', 'Bronze') THEN segment ELSE 'New' END AS segment,
       street, city, country,
       concat_ws(', ', street, city, country) AS full_address,
       registration_date, last_updated, _ingested_at, _source_system, _batch_id, _row_hash,
       spelled.segment AS raw_segment,
       preference
FROM spelled
