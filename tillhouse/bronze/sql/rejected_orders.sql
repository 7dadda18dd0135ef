-- uses: judged_order_records
SELECT * EXCLUDE (origin, _row_hash, _ingestion_date)
FROM judged_order_records
WHERE origin = 'feed' AND _reject_reason IS NOT NULL
