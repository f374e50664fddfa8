WITH raw AS (
    SELECT category, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating
    FROM purchases WHERE category IS NOT NULL
),
rated AS (
    SELECT category, rating,
           row_number() OVER (PARTITION BY category ORDER BY rating) - 1 AS r,
           count(*) OVER (PARTITION BY category) AS n
    FROM raw WHERE rating IS NOT NULL
),
medians AS (
    SELECT category,
           (min(rating) FILTER (WHERE r = (n - 1) // 2)
            + min(rating) FILTER (WHERE r = n // 2)) / 2 AS median_rating
    FROM rated GROUP BY category
)
SELECT raw.category, count(raw.rating) AS n_rated,
       count(*) FILTER (WHERE raw.rating IS NULL) AS n_missing,
       any_value(medians.median_rating) AS median_rating
FROM raw LEFT JOIN medians ON raw.category = medians.category
GROUP BY raw.category
