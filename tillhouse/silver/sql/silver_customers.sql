-- uses: ranked_customer_records
SELECT * EXCLUDE (raw_segment, preference) FROM ranked_customer_records WHERE preference = 1
