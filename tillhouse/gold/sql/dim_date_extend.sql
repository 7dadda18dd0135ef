-- uses: standard_days, silver_orders
WITH days AS (
    SELECT day FROM standard_days
    UNION SELECT order_date::DATE FROM order_history
    UNION SELECT order_date::DATE FROM silver_orders
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key,
       day AS full_date,
       isodow(day)::INT AS day_of_week,
       dayname(day) AS day_name,
       dayofmonth(day)::INT AS day_of_month,
       dayofyear(day)::INT AS day_of_year,
       weekofyear(day)::INT AS week_of_year,
       month(day)::INT AS month_number,
       monthname(day) AS month_name,
       quarter(day)::INT AS quarter,
       year(day)::INT AS year,
       isodow(day) IN (6, 7) AS is_weekend,
       false AS is_holiday,
       quarter(day)::INT AS fiscal_quarter,
       year(day)::INT AS fiscal_year,
       day NOT IN (SELECT day FROM standard_days) AS added
FROM days
