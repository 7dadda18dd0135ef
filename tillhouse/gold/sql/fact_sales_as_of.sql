-- uses: stored_sales
WITH valid AS (
    SELECT order_id, arg_max(d.customer_key, (effective_date, d.customer_key)) AS key
    FROM stored_sales o
    JOIN prior_dim_customer d USING (customer_id)
    WHERE effective_date <= order_day AND order_day < expiry_date
    GROUP BY order_id
),
earliest AS (
    SELECT order_id, arg_min(d.customer_key, (effective_date, d.customer_key)) AS key
    FROM stored_sales o
    JOIN prior_dim_customer d USING (customer_id)
    GROUP BY order_id
    HAVING bool_and(order_day < effective_date)
)
SELECT order_id, o.customer_id, date_key,
       coalesce(d.customer_key, -1) AS customer_key,
       CASE
           WHEN valid.key IS NOT NULL THEN 'valid'
           WHEN earliest.key IS NOT NULL THEN 'earliest'
           ELSE 'unknown'
       END AS match_type,
       segment, city, country
FROM stored_sales o
LEFT JOIN valid USING (order_id)
LEFT JOIN earliest USING (order_id)
LEFT JOIN prior_dim_customer d ON d.customer_key = coalesce(valid.key, earliest.key)
