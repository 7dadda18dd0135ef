WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.data') END AS records
    FROM crm_pages
)
SELECT page_id, fetched_at, payload,
       fetched_at AS _ingested_at,
       'customers_api' AS _source_system,
       strftime(fetched_at, '%Y%m%d_%H%M%S') AS _batch_id
FROM parsed
WHERE json_type(records) IS DISTINCT FROM 'ARRAY'
   OR list_bool_or([json_type(x) IS DISTINCT FROM 'OBJECT' FOR x IN json_extract(records, '$[*]')])
