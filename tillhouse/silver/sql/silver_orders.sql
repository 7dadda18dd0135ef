-- uses: typed_order_records
SELECT * EXCLUDE (origin)
FROM typed_order_records
WHERE origin = 'feed'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
