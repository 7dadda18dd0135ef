-- uses: ingest_orders, rejected_orders, standard_days, fact_sales
WITH exported AS (
    SELECT date_key, round(net_amount, 2) AS net_amount
    FROM fact_sales
    WHERE date_key BETWEEN 20200101 AND 20301231
      AND length(order_id) <= 50
      AND abs(round(discount_amount, 2)) < 100000000
      AND greatest(abs(gross_amount), abs(round(net_amount, 2))) < 10000000000
)
SELECT 'bronze_orders' AS table_name, count(*) AS row_count, NULL::DECIMAL(38, 6) AS net_amount
FROM ingest_orders
UNION ALL SELECT 'bronze_orders_rejected', count(*), NULL FROM rejected_orders
UNION ALL SELECT 'bronze_customers', count(*), NULL FROM crm_customers
UNION ALL SELECT 'bronze_products', count(*), NULL FROM product_catalog
UNION ALL SELECT 'silver_orders', count(*), coalesce(sum(net_amount), 0) FROM silver_orders
UNION ALL SELECT 'silver_customers', count(*), NULL FROM silver_customers
UNION ALL SELECT 'silver_products', count(*), NULL FROM silver_products
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer_merge
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product_merge
UNION ALL SELECT 'dim_date', count(*), NULL FROM standard_days
UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(net_amount), 0) FROM fact_sales
UNION ALL SELECT 'warehouse_sales', count(*), coalesce(sum(net_amount), 0)::DECIMAL(38, 6)
FROM exported
UNION ALL SELECT 'mv_daily_sales', count(DISTINCT date_key),
                 coalesce(sum(net_amount), 0)::DECIMAL(38, 6)
FROM exported
