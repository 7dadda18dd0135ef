-- uses: typed_order_records
WITH marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _row_hash DESC) = 1
               AS survives
    FROM typed_order_records
    WHERE origin = 'feed'
)
SELECT order_year, order_month,
       count(*) AS bronze_rows,
       count(*) FILTER (survives) AS silver_rows,
       bronze_rows - silver_rows AS dropped_rows,
       sum(net_amount) AS bronze_net,
       coalesce(sum(net_amount) FILTER (survives), 0) AS silver_net,
       bronze_net - silver_net AS dropped_net,
       coalesce(sum(round(net_amount, 2)) FILTER (survives), 0) AS rounded_net,
       rounded_net::DECIMAL(38, 6) - silver_net AS rounding_difference
FROM marked
GROUP BY order_year, order_month
