-- uses: latest_order_versions, silver_customers
WITH buyers AS (
    SELECT customer_id,
           count(*) AS order_count,
           sum(net) AS net_amount,
           min(order_date) AS first_order_at,
           max(order_date) AS last_order_at,
           first(product_id ORDER BY units DESC, product_id) AS top_product_id
    FROM (
        SELECT *, sum(quantity) OVER (PARTITION BY customer_id, product_id) AS units
        FROM latest_order_versions
    )
    GROUP BY customer_id
)
SELECT customer_id,
       _row_hash IS NOT NULL AS in_crm,
       full_name, segment, country,
       coalesce(order_count, 0) AS order_count,
       coalesce(net_amount, 0) AS net_amount,
       first_order_at, last_order_at, top_product_id
FROM buyers
FULL JOIN silver_customers USING (customer_id)
WHERE customer_id <> ''
