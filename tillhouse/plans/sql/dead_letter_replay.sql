-- uses: typed_order_records, silver_orders
WITH recovered AS (
    SELECT order_id, count(*) AS recovered_rows
    FROM typed_order_records
    WHERE origin = 'repaired'
    GROUP BY order_id
),
afterwards AS (
    SELECT *
    FROM typed_order_records
    WHERE origin IN ('feed', 'repaired')
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY _ingested_at DESC, _row_hash DESC) = 1
)
SELECT order_id, recovered_rows,
       CASE
           WHEN s.order_id IS NULL THEN 'inserted'
           WHEN (s._ingested_at, s._row_hash) <> (a._ingested_at, a._row_hash) THEN 'replaced'
           ELSE 'kept'
       END AS outcome,
       a.order_date, a.quantity, a.unit_price, a.net_amount, a.status, a._ingested_at, a._row_hash
FROM recovered JOIN afterwards a USING (order_id) LEFT JOIN silver_orders s USING (order_id)
