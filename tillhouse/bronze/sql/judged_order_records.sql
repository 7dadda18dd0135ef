-- The order records of the feed, the CSV files and the old shop system, each with the first rule
-- it breaks and its audit columns. Feed records in another notation also come repaired.
-- uses: order_file_records
WITH records AS (
    SELECT 'feed' AS origin, order_id, customer_id, order_date, product_id, quantity, unit_price,
           discount_pct, shipping_address, status, file_name, delivered_at
    FROM order_feed
    UNION ALL
    SELECT 'repaired', order_id, customer_id, translate(order_date, '/T', '- ') AS mended_date,
           product_id, quantity,
           regexp_replace(replace(unit_price, '$', ''), ',([0-9]{2})$', '.\1') AS mended_price,
           discount_pct, shipping_address, status, file_name, delivered_at
    FROM order_feed
    WHERE mended_date <> order_date OR mended_price <> unit_price
    UNION ALL
    SELECT 'file', f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], file_name, delivered_at
    FROM order_file_records
    WHERE len(f) = 9
    UNION ALL
    SELECT 'legacy', order_no, cust_no, placed_at, sku, qty, price_each, rebate, ship_to, NULL,
           NULL, exported_at
    FROM legacy_orders
)
SELECT * EXCLUDE (file_name, delivered_at),
       CASE
           WHEN order_id IS NULL THEN 'missing_order_id'
           WHEN order_date IS NULL THEN 'missing_order_date'
           WHEN product_id IS NULL THEN 'missing_product_id'
           WHEN quantity IS NULL THEN 'missing_quantity'
           WHEN unit_price IS NULL THEN 'missing_unit_price'
           WHEN NOT regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
               OR coalesce(TRY_CAST(quantity AS INT), 0) < 1 THEN 'bad_quantity'
           WHEN NOT regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
               OR coalesce(TRY_CAST(unit_price AS DECIMAL(18, 2)), -1) NOT BETWEEN 0 AND 99999999.99
               THEN 'bad_unit_price'
           WHEN strftime(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
               IS DISTINCT FROM order_date THEN 'bad_order_date'
       END AS _reject_reason,
       delivered_at AS _ingested_at,
       'orders_csv' AS _source_system,
       strftime(delivered_at, '%Y%m%d_%H%M%S') AS _batch_id,
       file_name AS _file_name,
       sha256(concat(order_id, '|', customer_id, '|', order_date, '|', product_id, '|',
                     quantity, '|', unit_price, '|', discount_pct, '|', shipping_address, '|',
                     status)) AS _row_hash,
       delivered_at::DATE AS _ingestion_date
FROM records
