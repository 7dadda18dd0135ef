WITH keys (table_name, key_value) AS (
    SELECT 'order_feed', trim(order_id, ' ') FROM order_feed
    UNION ALL SELECT 'crm_customers', customer_id FROM crm_customers
    UNION ALL SELECT 'product_catalog', trim(product_id, ' ') FROM product_catalog
    UNION ALL SELECT 'prior_dim_customer', customer_id FROM prior_dim_customer WHERE is_current
)
SELECT table_name, key_value, count(*) AS occurrences
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
