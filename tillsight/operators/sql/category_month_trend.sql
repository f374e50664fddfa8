WITH d AS (SELECT DISTINCT * FROM purchases),
m AS (
    SELECT category, CAST(date_trunc('month', CAST(purchased_at AS DATE)) AS DATE) AS month,
           sum(amount_usd) AS total_revenue, count(*) AS n_purchases
    FROM d GROUP BY 1, 2
)
SELECT a.category, a.month, CAST(a.total_revenue AS BIGINT) AS total_revenue, a.n_purchases,
       CAST(b.total_revenue AS BIGINT) AS prior_year_revenue,
       CASE WHEN b.total_revenue > 0 THEN
           sign(a.total_revenue - b.total_revenue)
           * CAST((2 * 10 * 100 * abs(a.total_revenue - b.total_revenue) + b.total_revenue)
                  // (2 * b.total_revenue) AS DOUBLE) / 10 END AS yoy_change_pct
FROM m a
LEFT JOIN m b ON a.category IS NOT DISTINCT FROM b.category
             AND a.month = CAST(b.month + INTERVAL 12 MONTH AS DATE)
ORDER BY a.category ASC NULLS FIRST, a.month
