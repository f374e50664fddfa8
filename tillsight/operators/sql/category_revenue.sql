SELECT category, CAST(sum(amount_usd) AS BIGINT) AS total_revenue,
       count(customer_id) AS n_orders
FROM tx
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS FIRST
