-- Every valid record of the feed and of the old shop system in Silver's shape.
-- uses: judged_order_records, cleaned_values
WITH typed AS (
    SELECT r.* REPLACE (
        trim(order_id, ' ') AS order_id,
        trim(customer_id, ' ') AS customer_id,
        trim(product_id, ' ') AS product_id,
        TRY_CAST(order_date AS TIMESTAMP) AS order_date,
        TRY_CAST(quantity AS INT) AS quantity,
        TRY_CAST(unit_price AS DECIMAL(10, 2)) AS unit_price,
        d.clean_discount AS discount_pct,
        s.clean_status AS status
    )
    FROM judged_order_records r
    LEFT JOIN cleaned_values d ON d.raw_value = r.discount_pct
    LEFT JOIN cleaned_values s ON s.raw_value = r.status
    WHERE _reject_reason IS NULL AND origin <> 'file'
)
SELECT origin, order_id, customer_id, product_id, order_date,
       strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       day(order_date)::INT AS order_day,
       quantity, unit_price, discount_pct,
       (quantity::DECIMAL(19, 0) * unit_price * coalesce(discount_pct, 0))::DECIMAL(28, 6)
           AS discount_amount,
       (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS gross_amount,
       (gross_amount - discount_amount)::DECIMAL(28, 6) AS net_amount,
       shipping_address, status, _ingested_at, _source_system, _batch_id, _row_hash
FROM typed
