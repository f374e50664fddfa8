WITH g AS (
    SELECT category, payment_method, count(*) AS n_purchases,
           CAST(sum(amount_usd) AS HUGEINT) AS r,
           count(*) FILTER (WHERE discount_applied = '是') AS nd
    FROM tx
    GROUP BY category, payment_method
),
w AS (
    SELECT *, sum(n_purchases) OVER (PARTITION BY category) AS n_all,
           sum(r) OVER (PARTITION BY category) AS r_all
    FROM g
)
SELECT category, payment_method, n_purchases,
       CAST((2 * 1000 * n_purchases + n_all) // (2 * n_all) AS DOUBLE) / 10 AS purchase_share_pct,
       CAST(r AS BIGINT) AS total_revenue,
       CASE WHEN r_all > 0 THEN
           sign(r) * CAST((2 * 1000 * abs(r) + r_all) // (2 * r_all) AS DOUBLE) / 10 END AS revenue_share_pct,
       CAST((2 * 1000 * nd + n_purchases) // (2 * n_purchases) AS DOUBLE) / 10 AS discounted_pct
FROM w
ORDER BY category ASC NULLS FIRST, n_purchases DESC, payment_method ASC NULLS FIRST
