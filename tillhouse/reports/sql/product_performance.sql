-- uses: stored_sales
SELECT product_id, product_name, category_l1,
       count(order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(net), 0) AS net_amount,
       (units * cost_price)::DECIMAL(38, 2) AS cost_amount,
       net_amount - cost_amount::DECIMAL(38, 6) AS margin_amount,
       rank() OVER (ORDER BY coalesce(sum(net), 0) DESC) AS net_rank
FROM stored_sales
FULL JOIN prior_dim_product USING (product_id)
GROUP BY product_id, product_name, category_l1, cost_price
