WITH g AS (
    SELECT subscribed, count(*) AS n_customers, sum(amount_usd) AS a, count(amount_usd) AS an
    FROM tx
    GROUP BY subscribed
)
SELECT subscribed, n_customers,
       CAST((2 * 10 * 100 * n_customers + sum(n_customers) OVER ())
            // (2 * sum(n_customers) OVER ()) AS DOUBLE) / 10 AS share_pct,
       CASE WHEN an > 0 THEN sign(a) * CAST((20000 * abs(a) + an) // (2 * an) AS DOUBLE) / 10000
       END AS avg_spend
FROM g
