-- uses: stored_sales
SELECT date_trunc('week', order_date)::DATE AS week_start,
       isoyear(order_date)::INT AS iso_year,
       week(order_date)::INT AS iso_week,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(gross) AS gross_amount,
       sum(discount) AS discount_amount,
       sum(net) AS net_amount,
       sum(net * 0.08) AS tax_amount,
       count(DISTINCT customer_id) AS buyers
FROM stored_sales
GROUP BY ALL
