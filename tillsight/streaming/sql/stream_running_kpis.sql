WITH d AS (SELECT DISTINCT * FROM purchases),
g AS (
    SELECT count(*) AS n, sum(amount_usd) AS a, count(amount_usd) AS an,
           sum(CAST(round(CASE WHEN isnan(rating) THEN NULL ELSE rating END * 1000000) AS HUGEINT)) AS s,
           count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS c
    FROM d
)
SELECT n AS n_purchases, CAST(a AS BIGINT) AS total_revenue,
       CASE WHEN an > 0 THEN sign(a) * CAST((200 * abs(a) + an) // (2 * an) AS DOUBLE) / 100
       END AS avg_order_value,
       CASE WHEN c > 0 THEN sign(s) * CAST((200 * abs(s) + c * 1000000) // (2 * c * 1000000)
                                           AS DOUBLE) / 100 END AS avg_rating
FROM g
