-- uses: dim_product_merge
WITH counts AS (
    SELECT trim(product_id, ' ') AS product_id, depot, counted_at, on_hand,
           date_trunc('week', counted_at)::DATE AS counted_in
    FROM stock_counts
    WHERE COLUMNS(*) IS NOT NULL
),
weeks AS (SELECT DISTINCT counted_in AS week_start FROM counts)
SELECT week_start, product_id, depot, coalesce(product_key, -1) AS product_key, counted_at, on_hand,
       counted_in < week_start AS carried_forward,
       (on_hand::DECIMAL(19, 0) * cost_price)::DECIMAL(21, 2) AS stock_value
FROM counts JOIN weeks ON counted_in <= week_start LEFT JOIN dim_product_merge USING (product_id)
QUALIFY row_number() OVER (PARTITION BY week_start, product_id, depot
                           ORDER BY counted_at DESC, on_hand) = 1
