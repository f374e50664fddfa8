WITH v AS (
    SELECT view_id,
           CASE WHEN len(genders) > 0 THEN genders END AS genders,
           CASE WHEN len(categories) > 0 THEN categories END AS categories,
           CASE WHEN len(seasons) > 0 THEN seasons END AS seasons,
           CASE WHEN len(tiers) > 0 THEN tiers END AS tiers
    FROM saved_views
),
m AS (
    SELECT v.view_id, t.*
    FROM v JOIN tx t
      ON (v.genders IS NULL OR (t.gender IS NOT NULL AND list_contains(v.genders, t.gender)))
     AND (v.categories IS NULL OR (t.category IS NOT NULL AND list_contains(v.categories, t.category)))
     AND (v.seasons IS NULL OR (t.season IS NOT NULL AND list_contains(v.seasons, t.season)))
     AND (v.tiers IS NULL OR (t.customer_tier IS NOT NULL AND list_contains(v.tiers, t.customer_tier)))
),
g AS (
    SELECT view_id, count(*) AS n, sum(amount_usd) AS a, count(amount_usd) AS an,
           sum(CAST(round(rating * 1000000) AS HUGEINT)) AS s, count(rating) AS c,
           count(*) FILTER (WHERE customer_tier IN ('回头客', '忠实客户')) AS k
    FROM m
    GROUP BY view_id
)
SELECT v.view_id,
       coalesce(g.n, 0) AS n_transactions,
       CAST(g.a AS BIGINT) AS total_revenue,
       CASE WHEN g.an > 0 THEN sign(g.a) * CAST((200 * abs(g.a) + g.an) // (2 * g.an) AS DOUBLE) / 100
       END AS avg_order_value,
       CASE WHEN g.c > 0 THEN sign(g.s) * CAST((200 * abs(g.s) + g.c * 1000000) // (2 * g.c * 1000000)
                                              AS DOUBLE) / 100 END AS avg_rating,
       CASE WHEN g.n > 0 THEN CAST((2 * 10 * 100 * g.k + g.n) // (2 * g.n) AS DOUBLE) / 10
       END AS repeat_rate_pct
FROM saved_views v
LEFT JOIN g ON v.view_id = g.view_id
