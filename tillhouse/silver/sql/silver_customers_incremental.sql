-- uses: silver_customers
SELECT s.*,
       1 + (first_seen >= DATE '2024-06-01')::INT + (first_seen >= DATE '2024-07-01')::INT
           AS first_run,
       1 + (_ingested_at >= DATE '2024-06-01')::INT + (_ingested_at >= DATE '2024-07-01')::INT
           AS last_run
FROM silver_customers s
JOIN (SELECT customer_id, min(fetched_at) AS first_seen FROM crm_customers GROUP BY customer_id)
    USING (customer_id)
