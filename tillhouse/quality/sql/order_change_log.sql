-- uses: typed_order_records
WITH deliveries AS (
    SELECT *
    FROM typed_order_records
    WHERE origin = 'feed'
    QUALIFY row_number() OVER (PARTITION BY order_id, _ingested_at ORDER BY _row_hash DESC) = 1
)
SELECT order_id,
       (row_number() OVER by_time)::INT AS delivery_no,
       _ingested_at,
       CASE
           WHEN lag(_row_hash) OVER by_time IS NULL THEN 'new'
           WHEN lag(_row_hash) OVER by_time = _row_hash THEN 'resent'
           ELSE 'changed'
       END AS change_type,
       status,
       lag(status) OVER by_time AS previous_status,
       net_amount,
       (net_amount - lag(net_amount, 1, 0) OVER by_time)::DECIMAL(28, 6) AS net_change
FROM deliveries
WINDOW by_time AS (PARTITION BY order_id ORDER BY _ingested_at)
