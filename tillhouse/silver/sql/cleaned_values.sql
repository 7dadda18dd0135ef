-- What every spelling of a status or discount reads as.
WITH spellings AS (
    SELECT unnest([status, discount_pct]) AS raw_value FROM order_feed
    UNION
    SELECT rebate FROM legacy_orders
),
readings AS (
    SELECT raw_value,
           lower(trim(raw_value, ' ')) AS folded,
           CASE
               WHEN contains(raw_value, '%') THEN
                   TRY_CAST(regexp_extract(raw_value, '[0-9]+(\.[0-9]+)?') AS DECIMAL(18, 2)) * 0.01
               WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN
                   TRY_CAST(raw_value AS DECIMAL(18, 4))
           END AS fraction
    FROM spellings
)
SELECT raw_value,
       CASE
           WHEN folded IN ('complete', 'done', 'finished') THEN 'completed'
           WHEN folded IN ('ship', 'in transit') THEN 'shipped'
           ELSE folded
       END AS clean_status,
       CASE WHEN abs(fraction) < 10 THEN fraction::DECIMAL(5, 4) END AS clean_discount
FROM readings
