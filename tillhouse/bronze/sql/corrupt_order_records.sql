-- uses: order_file_records
SELECT record_text AS corrupt_text,
       delivered_at AS _ingested_at,
       'orders_csv' AS _source_system,
       strftime(delivered_at, '%Y%m%d_%H%M%S') AS _batch_id,
       file_name AS _file_name
FROM order_file_records
WHERE len(f) <> 9
