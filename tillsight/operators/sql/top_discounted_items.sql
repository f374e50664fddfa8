WITH g AS (
    SELECT item, count(*) FILTER (WHERE discount_applied = '是') AS k, count(*) AS n
    FROM tx
    GROUP BY item
)
SELECT item, CAST((2 * 100 * 100 * k + n) // (2 * n) AS DOUBLE) / 100 AS discount_rate_pct
FROM g
ORDER BY discount_rate_pct DESC, item ASC NULLS FIRST
LIMIT 5
