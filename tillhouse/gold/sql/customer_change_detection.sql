-- uses: silver_customers, current_customers
WITH compared AS (
    SELECT coalesce(s.customer_id, d.customer_id) AS customer_id,
           s.customer_id IS NOT NULL AS in_crm,
           d.customer_key AS current_key,
           concat_ws(',',
               CASE WHEN s.email IS DISTINCT FROM d.email THEN 'email' END,
               CASE WHEN s.segment IS DISTINCT FROM d.segment THEN 'segment' END,
               CASE WHEN s.city IS DISTINCT FROM d.city THEN 'city' END,
               CASE WHEN s.country IS DISTINCT FROM d.country THEN 'country' END
           ) AS differences
    FROM silver_customers s
    FULL JOIN current_customers d ON d.customer_id = s.customer_id
)
SELECT customer_id,
       CASE
           WHEN current_key IS NULL THEN 'new'
           WHEN NOT in_crm THEN 'absent'
           WHEN differences <> '' THEN 'changed'
           ELSE 'unchanged'
       END AS change_type,
       CASE WHEN change_type = 'changed' THEN differences END AS changed_columns,
       current_key
FROM compared
