-- The stored orders with their day, month and amounts.
SELECT *,
       order_date::DATE AS order_day,
       date_trunc('month', order_date)::DATE AS month_start,
       year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month,
       strftime(order_date, '%Y%m%d')::INT AS date_key,
       (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS gross,
       (gross * coalesce(discount_pct, 0))::DECIMAL(28, 6) AS discount,
       (gross - discount)::DECIMAL(28, 6) AS net
FROM order_history
