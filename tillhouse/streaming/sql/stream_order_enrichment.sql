-- uses: typed_order_records, current_customers
SELECT DISTINCT ON (_row_hash)
       _row_hash, order_id,
       order_date_key AS date_key,
       coalesce(customer_key, -1) AS customer_key,
       segment,
       coalesce(product_key, -1) AS product_key,
       category_l1, status, net_amount
FROM typed_order_records
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN prior_dim_product USING (product_id)
WHERE origin = 'feed'
