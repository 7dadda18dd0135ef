-- uses: silver_orders
WITH latest AS (
    SELECT trim(s.product_id, ' ') AS product_id, on_hand
    FROM stock_counts s
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trim(s.product_id, ' '), depot ORDER BY counted_at DESC, on_hand
    ) = 1
),
sales AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM silver_orders
    WHERE order_date_key BETWEEN 20240603 AND 20240630
    GROUP BY product_id
)
SELECT product_id,
       count(*) AS depots,
       sum(on_hand)::BIGINT AS on_hand,
       coalesce(units, 0) AS units_28_days,
       sum(on_hand) * 28 / units AS days_of_cover
FROM latest
LEFT JOIN sales USING (product_id)
GROUP BY product_id, units
