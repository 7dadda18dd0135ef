-- What each customer had ordered by the cut-off, and what they ordered in the quarter after it.
-- uses: stored_sales
SELECT customer_id,
       count(*) FILTER (date_key < 20231001) AS prior_orders,
       bool_or(date_key BETWEEN 20231001 AND 20231231) AS bought_again,
       sum(net) FILTER (date_key < 20231001) AS prior_net,
       coalesce(sum(net) FILTER (date_key BETWEEN 20231001 AND 20231231), 0) AS actual_net
FROM stored_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING prior_orders > 0
