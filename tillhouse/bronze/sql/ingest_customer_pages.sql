-- uses: parsed_customer_records
SELECT * EXCLUDE (_ingestion_date) FROM parsed_customer_records WHERE page_id IS NOT NULL
