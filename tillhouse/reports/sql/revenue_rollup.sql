-- uses: stored_sales
SELECT grouping(order_year, order_month)::INT AS grouping_level,
       order_year, order_month,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(gross) AS gross_amount,
       sum(discount) AS discount_amount,
       sum(net) AS net_amount,
       sum(net * 0.08) AS tax_amount
FROM stored_sales
GROUP BY ROLLUP (order_year, order_month)
HAVING count(*) > 0
