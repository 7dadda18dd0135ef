-- uses: cleaned_values
SELECT 'status' AS column_name, raw_value, clean_status, NULL AS clean_discount,
       count(*) AS row_count
FROM order_feed
JOIN cleaned_values ON raw_value = status
GROUP BY ALL
UNION ALL
SELECT 'discount_pct', raw_value, NULL, clean_discount, count(*)
FROM order_feed
JOIN cleaned_values ON raw_value = discount_pct
GROUP BY ALL
