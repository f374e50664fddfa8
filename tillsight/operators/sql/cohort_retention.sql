WITH d AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL),
m AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(purchased_at AS DATE)) AS month FROM d),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
g AS (
    SELECT CAST(cohort_month AS DATE) AS cohort_month,
           CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
           count(*) AS n_active
    FROM c GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, s.n_active AS n_customers, g.n_active,
       CAST((2 * 10 * 100 * g.n_active + s.n_active) // (2 * s.n_active) AS DOUBLE) / 10 AS retention_pct
FROM g JOIN g AS s ON s.cohort_month = g.cohort_month AND s.months_since = 0
ORDER BY g.cohort_month, g.months_since
