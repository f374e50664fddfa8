WITH g AS (
    SELECT count(*) AS n, sum(amount_usd) AS a, count(amount_usd) AS an,
           sum(CAST(round(rating * 1000000) AS HUGEINT)) AS s, count(rating) AS c,
           count(*) FILTER (WHERE customer_tier IN ('回头客', '忠实客户')) AS k
    FROM tx
)
SELECT n AS n_transactions,
       CAST(a AS BIGINT) AS total_revenue,
       CASE WHEN an > 0 THEN sign(a) * CAST((200 * abs(a) + an) // (2 * an) AS DOUBLE) / 100
       END AS avg_order_value,
       CASE WHEN c > 0 THEN sign(s) * CAST((200 * abs(s) + c * 1000000) // (2 * c * 1000000)
                                           AS DOUBLE) / 100 END AS avg_rating,
       CASE WHEN n > 0 THEN CAST((2 * 10 * 100 * k + n) // (2 * n) AS DOUBLE) / 10
       END AS repeat_rate_pct
FROM g
