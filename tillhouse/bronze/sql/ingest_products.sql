SELECT *,
       TIMESTAMP '2024-07-01 02:00:00' AS _ingested_at,
       'products_db' AS _source_system,
       '20240701_020000' AS _batch_id,
       DATE '2024-07-01' AS _ingestion_date
FROM product_catalog
