WITH month_ends AS (
    SELECT last_day(DATE '2022-01-01' + INTERVAL (n) MONTH) AS snapshot_date FROM range(24) r(n)
),
standing AS (
    SELECT snapshot_date, segment, country
    FROM month_ends
    JOIN prior_dim_customer ON effective_date <= snapshot_date AND snapshot_date < expiry_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, customer_id ORDER BY effective_date DESC, customer_key DESC
    ) = 1
)
SELECT snapshot_date,
       coalesce(segment, 'Unknown') AS segment,
       coalesce(country, 'Unknown') AS country,
       count(*) AS customers
FROM standing
GROUP BY ALL
