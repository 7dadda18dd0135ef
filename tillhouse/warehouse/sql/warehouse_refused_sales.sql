-- uses: stored_sales
WITH screened AS (
    SELECT order_id, date_key, customer_key, product_key, quantity, unit_price,
           gross AS gross_amount, discount AS discount_amount, net AS net_amount,
           CASE
               WHEN date_key NOT BETWEEN 20200101 AND 20301231 THEN 'unknown_day'
               WHEN customer_key <> -1
                   AND customer_key NOT IN (SELECT customer_key FROM prior_dim_customer)
                   THEN 'lost_customer'
               WHEN product_key <> -1
                   AND product_key NOT IN (SELECT product_key FROM prior_dim_product)
                   THEN 'lost_product'
               WHEN length(order_id) > 50 THEN 'order_id_too_long'
               WHEN abs(round(discount, 2)) >= 100000000
                   OR greatest(abs(gross), abs(round(net, 2))) >= 10000000000
                   THEN 'amount_too_large'
           END AS refusal
    FROM stored_sales
)
SELECT * FROM screened WHERE refusal IS NOT NULL
