SELECT customer_key,
       left(customer_id, 50) AS customer_id,
       left(first_name, 100) AS first_name,
       left(last_name, 100) AS last_name,
       left(email, 255) AS email,
       left(segment, 50) AS segment,
       left(city, 100) AS city,
       left(country, 100) AS country,
       registration_date, effective_date, expiry_date, is_current, version,
       coalesce(
           greatest(length(d.customer_id), length(d.segment)) > 50
           OR greatest(length(d.first_name), length(d.last_name)) > 100
           OR greatest(length(d.city), length(d.country)) > 100
           OR length(d.email) > 255,
           false
       ) AS was_cut
FROM prior_dim_customer d
UNION ALL
SELECT -1, 'Unknown', NULL, NULL, NULL, 'Unknown', NULL, NULL, NULL, DATE '2020-01-01',
       DATE '2099-12-31', true, 1, false
WHERE -1 NOT IN (SELECT customer_key FROM prior_dim_customer)
