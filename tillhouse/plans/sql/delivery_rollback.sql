-- uses: typed_order_records, stored_sales
WITH versions AS (
    SELECT order_id, date_key, status, net::DECIMAL(28, 6) AS net_amount, delivered_at,
           NULL AS _row_hash, false AS withdrawn
    FROM stored_sales
    UNION ALL
    SELECT order_id, order_date_key, status, net_amount, _ingested_at, _row_hash,
           _ingested_at::DATE = DATE '2024-05-21'
    FROM typed_order_records
    WHERE origin = 'feed'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY delivered_at DESC, _row_hash DESC NULLS LAST) AS place
    FROM versions
),
remaining AS (
    SELECT * FROM ranked WHERE NOT withdrawn QUALIFY place = min(place) OVER (PARTITION BY order_id)
)
SELECT order_id, CASE WHEN n.place IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       o.date_key AS old_date_key, o.status AS old_status, o.net_amount AS old_net_amount,
       n.date_key AS new_date_key, n.status AS new_status, n.net_amount AS new_net_amount,
       n.delivered_at AS new_delivered_at
FROM ranked o LEFT JOIN remaining n USING (order_id)
WHERE o.place = 1 AND o.withdrawn
