SELECT shipping_type,
       CASE WHEN count(amount_usd) > 0 THEN
           sign(sum(amount_usd)) * CAST((20000 * abs(sum(amount_usd)) + count(amount_usd))
                                        // (2 * count(amount_usd)) AS DOUBLE) / 10000 END AS avg_spend,
       count(customer_id) AS n_orders
FROM tx
GROUP BY shipping_type
ORDER BY avg_spend DESC NULLS LAST, shipping_type ASC NULLS FIRST
