-- uses: silver_customers, customer_change_detection
WITH versions AS (
    SELECT d.* REPLACE (
        if(is_current AND c.customer_id IS NOT NULL, DATE '2024-07-01', expiry_date) AS expiry_date,
        is_current AND c.customer_id IS NULL AS is_current
    )
    FROM prior_dim_customer d
    LEFT JOIN customer_change_detection c
        ON c.customer_id = d.customer_id AND c.change_type = 'changed'
    UNION ALL
    SELECT (SELECT coalesce(max(customer_key), 0) FROM prior_dim_customer)
               + row_number() OVER (ORDER BY change_type = 'changed', s.customer_id),
           s.customer_id, first_name, last_name, full_name, email, segment, city, country,
           full_address, registration_date, DATE '2024-07-01', DATE '2099-12-31', true,
           (SELECT coalesce(max(version), 0) + 1
            FROM prior_dim_customer d
            WHERE d.customer_id = s.customer_id)
    FROM silver_customers s
    JOIN customer_change_detection USING (customer_id)
    WHERE change_type IN ('new', 'changed')
)
SELECT *, sha256(concat(email, '|', segment, '|', city, '|', country)) AS _tracking_hash
FROM versions
