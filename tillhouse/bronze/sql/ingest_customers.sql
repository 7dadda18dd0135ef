-- uses: parsed_customer_records
SELECT * EXCLUDE (page_id, record_index) FROM parsed_customer_records WHERE page_id IS NULL
