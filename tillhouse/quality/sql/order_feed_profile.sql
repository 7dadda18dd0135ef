SELECT date_trunc('month', delivered_at)::DATE AS delivery_month,
       column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
       count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% '))
           AS padded_count,
       count(DISTINCT cell) AS distinct_count,
       min(length(cell))::INT AS min_length,
       max(length(cell))::INT AS max_length
FROM order_feed
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    order_id, customer_id, order_date, product_id, quantity, unit_price, discount_pct,
    shipping_address, status
))
GROUP BY ALL
