SELECT item, count(customer_id) AS n_orders, CAST(sum(amount_usd) AS BIGINT) AS total_revenue
FROM tx
GROUP BY item
ORDER BY n_orders DESC, item ASC NULLS FIRST
LIMIT 10
