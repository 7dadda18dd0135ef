-- uses: stored_sales
SELECT date_key,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(gross) AS gross_amount,
       sum(discount) AS discount_amount,
       sum(net) AS net_amount,
       sum(net * 0.08) AS tax_amount,
       sum(sum(net)) OVER (ORDER BY order_day RANGE INTERVAL 6 DAYS PRECEDING) AS net_7_days
FROM stored_sales
GROUP BY date_key, order_day
