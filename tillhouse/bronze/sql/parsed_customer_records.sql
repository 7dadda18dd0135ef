-- The CRM's records, pulled as rows or as pages, with parsed dates and audit columns.
WITH replies AS (
    SELECT page_id, fetched_at,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data[*]') END AS elements
    FROM crm_pages
),
elements AS (
    SELECT page_id, fetched_at, generate_subscripts(elements, 1) - 1 AS place, unnest(elements) AS e
    FROM replies
    WHERE list_bool_and([coalesce(json_type(x) = 'OBJECT', false) FOR x IN elements])
),
records AS (
    SELECT NULL::BIGINT AS page_id, NULL::INT AS record_index, * FROM crm_customers
    UNION ALL
    SELECT page_id, place::INT, e ->> 'customer_id', e ->> 'first_name', e ->> 'last_name',
           e ->> 'email', e ->> 'segment', e ->> 'street', e ->> 'city', e ->> 'country',
           e ->> 'registration_date', e ->> 'last_updated', fetched_at
    FROM elements
)
SELECT page_id, record_index, customer_id, first_name, last_name, email, segment, street, city,
       country,
       CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d')
            THEN try_strptime(registration_date, '%Y-%m-%d')::DATE END AS registration_date,
       CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN try_strptime(last_updated, '%Y-%m-%dT%H:%M:%S') END AS last_updated,
       fetched_at AS _ingested_at,
       'customers_api' AS _source_system,
       strftime(fetched_at, '%Y%m%d_%H%M%S') AS _batch_id,
       sha256(concat_ws('|', customer_id, email, segment, city, country)) AS _row_hash,
       fetched_at::DATE AS _ingestion_date
FROM records
WHERE customer_id IS NOT NULL
