SELECT * REPLACE (
    trim(product_id, ' ') AS product_id,
    trim(product_name, ' ') AS product_name,
    trim(brand, ' ') AS brand
)
FROM product_catalog c
QUALIFY row_number() OVER (
    PARTITION BY trim(c.product_id, ' ') ORDER BY updated_at DESC NULLS LAST, c.product_id
) = 1
