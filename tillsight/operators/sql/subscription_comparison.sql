WITH g AS (
    SELECT subscribed,
           count(customer_id) AS n_customers,
           sum(amount_usd) AS a, count(amount_usd) AS an,
           sum(CAST(round(rating * 1000000) AS HUGEINT)) AS s, count(rating) AS c
    FROM tx
    GROUP BY subscribed
),
r AS (
    SELECT *, (abs(s) * 100) // (c * 1000000) AS q0,
           ((abs(s) * 100) - ((abs(s) * 100) // (c * 1000000)) * (c * 1000000)) * 2 AS rest2,
           c * 1000000 AS d
    FROM g
)
SELECT subscribed, n_customers,
       CASE WHEN an > 0 THEN sign(a) * CAST((20000 * abs(a) + an) // (2 * an) AS DOUBLE) / 10000
       END AS avg_spend,
       CAST(a AS BIGINT) AS total_revenue,
       CASE WHEN d > 0 THEN sign(s) * CAST(q0 + CASE WHEN rest2 > d OR (rest2 = d AND q0 % 2 = 1)
                                             THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_rating
FROM r
ORDER BY total_revenue DESC NULLS LAST, subscribed ASC NULLS FIRST
