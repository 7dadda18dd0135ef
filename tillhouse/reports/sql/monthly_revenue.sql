-- uses: revenue_rollup
WITH months AS (
    SELECT * EXCLUDE (grouping_level), order_year * 12 + order_month AS serial
    FROM revenue_rollup
    WHERE grouping_level = 0
)
SELECT m.* EXCLUDE (serial),
       m.net_amount::DOUBLE / nullif(last_month.net_amount, 0)::DOUBLE AS month_ratio,
       m.net_amount::DOUBLE / nullif(last_year.net_amount, 0)::DOUBLE AS year_ratio
FROM months m
LEFT JOIN months last_month ON last_month.serial = m.serial - 1
LEFT JOIN months last_year ON last_year.serial = m.serial - 12
