WITH g AS (
    SELECT state, CAST(sum(amount_usd) AS HUGEINT) AS s, count(*) AS n_purchases,
           count(DISTINCT customer_id) AS n_customers, count(amount_usd) AS na
    FROM tx
    GROUP BY state
)
SELECT row_number() OVER (ORDER BY s DESC NULLS LAST, state ASC NULLS FIRST) AS revenue_rank,
       state, CAST(s AS BIGINT) AS total_revenue, n_purchases, n_customers,
       CASE WHEN na > 0 THEN sign(s) * CAST((200 * abs(s) + na) // (2 * na) AS DOUBLE) / 100
       END AS avg_spend
FROM g
ORDER BY revenue_rank
