WITH g AS (
    SELECT age_group, season, count(*) AS n_purchases, CAST(sum(amount_usd) AS HUGEINT) AS r
    FROM tx
    GROUP BY age_group, season
),
w AS (
    SELECT *, sum(n_purchases) OVER (PARTITION BY age_group) AS n_all,
           sum(r) OVER (PARTITION BY age_group) AS r_all
    FROM g
)
SELECT age_group, season, n_purchases,
       CAST((2 * 1000 * n_purchases + n_all) // (2 * n_all) AS DOUBLE) / 10 AS purchase_share_pct,
       CAST(r AS BIGINT) AS total_revenue,
       CASE WHEN r_all > 0 THEN
           sign(r) * CAST((2 * 1000 * abs(r) + r_all) // (2 * r_all) AS DOUBLE) / 10 END AS revenue_share_pct
FROM w
ORDER BY list_position(['青年', '成年', '中年', '老年'], age_group) ASC NULLS FIRST, season ASC NULLS FIRST
