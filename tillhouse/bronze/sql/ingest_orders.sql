-- uses: judged_order_records
SELECT * EXCLUDE (origin, _reject_reason)
FROM judged_order_records
WHERE origin = 'feed' AND _reject_reason IS NULL
