-- uses: ranked_customer_records
WITH issues AS (
    SELECT customer_id,
           unnest([
               CASE
                   WHEN coalesce(email, '') = '' THEN 'missing_email'
                   WHEN email NOT LIKE '_%@_%._%' OR email LIKE '%@%@%'
                       OR regexp_matches(email, '[ \t\r\n]') THEN 'bad_email'
               END,
               CASE WHEN raw_segment IS DISTINCT FROM segment THEN 'defaulted_segment' END,
               CASE WHEN '' IN (coalesce(first_name, ''), coalesce(last_name, ''))
                    THEN 'missing_name' END,
               CASE WHEN '' IN (coalesce(city, ''), coalesce(country, '')) THEN 'missing_place' END,
               CASE WHEN registration_date IS NULL OR last_updated IS NULL THEN 'bad_dates' END
           ]) AS issue,
           _ingested_at
    FROM ranked_customer_records
    WHERE preference = 1
)
SELECT * FROM issues WHERE issue IS NOT NULL
