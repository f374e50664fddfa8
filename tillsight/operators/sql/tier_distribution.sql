WITH g AS (
    SELECT CASE WHEN previous_purchases = 1 THEN '新客户'
                WHEN previous_purchases BETWEEN 2 AND 10 THEN '回头客'
                ELSE '忠实客户' END AS customer_tier,
           count(*) AS n_customers
    FROM tx
    GROUP BY 1
)
SELECT customer_tier, n_customers,
       CAST((2 * 10 * 100 * n_customers + sum(n_customers) OVER ())
            // (2 * sum(n_customers) OVER ()) AS DOUBLE) / 10 AS share_pct
FROM g
ORDER BY n_customers DESC, customer_tier
