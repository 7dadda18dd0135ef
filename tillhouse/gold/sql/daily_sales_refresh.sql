-- uses: latest_order_versions
SELECT date_key,
       count(*) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(gross) AS gross_amount,
       sum(discount) AS discount_amount,
       sum(net) AS net_amount,
       sum(net * 0.08) AS tax_amount
FROM latest_order_versions
GROUP BY date_key
