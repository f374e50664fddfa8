SELECT 0.0 AS q, CAST(quantile_cont(age, 0.0) AS DOUBLE) AS edge, CAST(NULL AS VARCHAR) AS band FROM purchases
UNION ALL
SELECT 0.25, CAST(quantile_cont(age, 0.25) AS DOUBLE), '青年' FROM purchases
UNION ALL
SELECT 0.5, CAST(quantile_cont(age, 0.5) AS DOUBLE), '成年' FROM purchases
UNION ALL
SELECT 0.75, CAST(quantile_cont(age, 0.75) AS DOUBLE), '中年' FROM purchases
UNION ALL
SELECT 1.0, CAST(quantile_cont(age, 1.0) AS DOUBLE), '老年' FROM purchases
