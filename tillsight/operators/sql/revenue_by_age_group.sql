SELECT age_group,
       CAST(sum(amount_usd) AS BIGINT) AS total_revenue,
       count(customer_id) AS n_customers,
       CASE WHEN count(amount_usd) > 0 THEN
           sign(sum(amount_usd)) * CAST((20000 * abs(sum(amount_usd)) + count(amount_usd))
                                        // (2 * count(amount_usd)) AS DOUBLE) / 10000 END AS avg_spend
FROM tx
GROUP BY age_group
ORDER BY total_revenue DESC NULLS LAST, age_group ASC NULLS FIRST
