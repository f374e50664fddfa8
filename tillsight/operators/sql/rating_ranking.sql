WITH g AS (
    SELECT item, sum(CAST(round(rating * 1000000) AS HUGEINT)) AS s, count(rating) AS c
    FROM tx
    GROUP BY item
),
r AS (
    SELECT item, CAST(s AS DOUBLE) / (c * 1000000.0) AS m,
           (abs(s) * 100) // (c * 1000000) AS q0,
           ((abs(s) * 100) - ((abs(s) * 100) // (c * 1000000)) * (c * 1000000)) * 2 AS rest2,
           c * 1000000 AS d, sign(s) AS sg
    FROM g
)
SELECT CAST(row_number() OVER (ORDER BY m DESC NULLS LAST, item ASC NULLS FIRST) AS BIGINT)
           AS item_rank,
       item,
       CASE WHEN d > 0 THEN sg * CAST(q0 + CASE WHEN rest2 > d OR (rest2 = d AND q0 % 2 = 1)
                                              THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_rating
FROM r
ORDER BY item_rank
