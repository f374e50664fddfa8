WITH g AS (
    SELECT gender, sum(amount_usd) AS total_revenue
    FROM tx
    GROUP BY gender
),
t AS (SELECT *, sum(total_revenue) OVER () AS whole FROM g)
SELECT gender, CAST(total_revenue AS BIGINT) AS total_revenue,
       CASE WHEN whole > 0 THEN
           sign(total_revenue) * CAST((2 * 10 * 100 * abs(total_revenue) + whole) // (2 * whole)
                                      AS DOUBLE) / 10 END AS share_pct
FROM t
