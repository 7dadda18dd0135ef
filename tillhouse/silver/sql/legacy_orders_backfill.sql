-- uses: typed_order_records
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct,
       NULL AS shipping_address, status, delivered_at, 'history' AS origin
FROM order_history
UNION ALL
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct,
       shipping_address, status, _ingested_at, origin
FROM typed_order_records
ANTI JOIN order_history USING (order_id)
WHERE origin = 'legacy'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
