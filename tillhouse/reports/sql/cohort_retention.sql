-- uses: stored_sales
WITH members AS (
    SELECT customer_id,
           min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM stored_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month,
       datediff('month', cohort_month, month_start)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate,
       sum(net) AS net_amount,
       (sum(sum(net)) OVER (PARTITION BY cohort_month ORDER BY month_start))::DOUBLE / cohort_size
           AS value_per_customer
FROM stored_sales
JOIN members USING (customer_id)
GROUP BY cohort_month, cohort_size, month_start
