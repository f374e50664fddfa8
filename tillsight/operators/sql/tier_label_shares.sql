WITH l AS (
    SELECT * FROM (VALUES (0, '新客户'), (1, '回头客'), (2, '忠实客户')) AS t(i, label)
),
total AS (SELECT count(*) AS whole FROM tx),
c AS (SELECT customer_tier, count(*) AS n FROM tx GROUP BY 1)
SELECT l.label, coalesce(c.n, 0) AS n,
       CASE WHEN whole > 0 THEN CAST((2 * 10 * 100 * coalesce(c.n, 0) + whole) // (2 * whole)
                                     AS DOUBLE) / 10 END AS pct
FROM l LEFT JOIN c ON l.label = c.customer_tier CROSS JOIN total
ORDER BY l.i
