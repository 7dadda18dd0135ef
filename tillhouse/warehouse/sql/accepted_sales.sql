-- The exported sales without sale_key, whose values are arbitrary.
-- uses: stored_sales, warehouse_refused_sales
SELECT date_key, customer_key, product_key, order_id, quantity, unit_price,
       round(discount, 2)::DECIMAL(10, 2) AS discount_amount,
       gross::DECIMAL(12, 2) AS gross_amount,
       round(net, 2)::DECIMAL(12, 2) AS net_amount
FROM stored_sales
ANTI JOIN warehouse_refused_sales USING (order_id)
