-- uses: fact_sales_as_of
WITH resolved AS (
    SELECT order_id, a.date_key,
           o.customer_key AS old_customer_key,
           if(o.customer_key <> -1
                  AND o.customer_key IN (SELECT customer_key FROM prior_dim_customer),
              o.customer_key, a.customer_key) AS new_customer_key,
           o.product_key AS old_product_key,
           if(o.product_key <> -1
                  AND o.product_key IN (SELECT product_key FROM prior_dim_product),
              o.product_key, coalesce(p.product_key, -1)) AS new_product_key
    FROM order_history o
    JOIN fact_sales_as_of a USING (order_id)
    LEFT JOIN prior_dim_product p USING (product_id)
)
SELECT *
FROM resolved
WHERE old_customer_key <> new_customer_key OR old_product_key <> new_product_key
