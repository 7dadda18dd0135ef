WITH RECURSIVE folded AS (
    SELECT DISTINCT
           customer_id,
           nullif(
               lower(trim(COLUMNS(['email', 'first_name', 'last_name', 'street', 'city']), ' ')), ''
           ) AS '\0'
    FROM crm_customers
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM folded a
    JOIN folded b USING (email)
    WHERE email LIKE '%@%' AND email NOT LIKE '%.invalid'
    UNION
    SELECT a.customer_id, b.customer_id
    FROM folded a
    JOIN folded b USING (first_name, last_name, street, city)
),
reach (customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM folded
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
