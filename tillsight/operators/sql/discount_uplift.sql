WITH g AS (
    SELECT category, season,
           count(*) FILTER (WHERE discount_applied = '是') AS n_discounted,
           CAST(sum(amount_usd) FILTER (WHERE discount_applied = '是') AS HUGEINT) AS sd,
           count(amount_usd) FILTER (WHERE discount_applied = '是') AS nd,
           count(*) FILTER (WHERE discount_applied = '否') AS n_full_price,
           CAST(sum(amount_usd) FILTER (WHERE discount_applied = '否') AS HUGEINT) AS sf,
           count(amount_usd) FILTER (WHERE discount_applied = '否') AS nf
    FROM tx
    GROUP BY category, season
),
u AS (SELECT *, sd * nf - sf * nd AS gap, sf * nd AS base FROM g)
SELECT category, season, n_discounted,
       CASE WHEN nd > 0 THEN sign(sd) * CAST((200 * abs(sd) + nd) // (2 * nd) AS DOUBLE) / 100
       END AS avg_spend_discounted,
       n_full_price,
       CASE WHEN nf > 0 THEN sign(sf) * CAST((200 * abs(sf) + nf) // (2 * nf) AS DOUBLE) / 100
       END AS avg_spend_full_price,
       CASE WHEN nd > 0 AND base > 0 THEN
           sign(gap) * CAST((2 * 1000 * abs(gap) + base) // (2 * base) AS DOUBLE) / 10 END AS uplift_pct
FROM u
ORDER BY category ASC NULLS FIRST, season ASC NULLS FIRST
