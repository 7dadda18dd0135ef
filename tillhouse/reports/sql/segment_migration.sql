WITH steps AS (
    SELECT customer_id,
           date_trunc('month', effective_date)::DATE AS month_start,
           lag(coalesce(segment, 'Unknown')) OVER (
               PARTITION BY customer_id ORDER BY effective_date, version, customer_key
           ) AS from_segment,
           coalesce(segment, 'Unknown') AS to_segment
    FROM prior_dim_customer
)
SELECT month_start, from_segment, to_segment,
       count(*) AS moves,
       count(DISTINCT customer_id) AS customers
FROM steps
WHERE from_segment <> to_segment
GROUP BY ALL
