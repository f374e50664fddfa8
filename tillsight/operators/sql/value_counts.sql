WITH c AS (
    SELECT age_group AS value, count(*) AS n FROM tx WHERE age_group IS NOT NULL GROUP BY 1
),
l AS (SELECT unnest(['青年', '成年', '中年', '老年']) AS value)
SELECT coalesce(c.value, l.value) AS value, coalesce(c.n, 0) AS n
FROM c FULL JOIN l ON c.value = l.value
ORDER BY n DESC, value
