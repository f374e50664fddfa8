WITH g AS (
    SELECT customer_tier, count(*) AS n_customers
    FROM tx
    GROUP BY customer_tier
)
SELECT customer_tier, n_customers,
       CAST((2 * 10 * 100 * n_customers + sum(n_customers) OVER ())
            // (2 * sum(n_customers) OVER ()) AS DOUBLE) / 10 AS share_pct
FROM g
ORDER BY n_customers DESC, customer_tier
