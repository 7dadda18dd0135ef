-- uses: customer_lifetime_value
SELECT m.month_start,
       count(*) AS buyers,
       count(later.customer_id) AS retained,
       retained / buyers AS retention_rate
FROM customer_lifetime_value m
LEFT JOIN customer_lifetime_value later
    ON later.customer_id = m.customer_id AND later.month_start = m.month_start + INTERVAL 1 MONTH
GROUP BY m.month_start
