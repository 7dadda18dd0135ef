-- uses: silver_customers
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id, first_name, last_name, full_name, email, segment, city, country, full_address,
       registration_date,
       DATE '2024-07-01' AS effective_date,
       DATE '2099-12-31' AS expiry_date,
       true AS is_current,
       1 AS version,
       sha256(concat(email, '|', segment, '|', city, '|', country)) AS _tracking_hash
FROM silver_customers
