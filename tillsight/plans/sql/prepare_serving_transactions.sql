-- The cleaned table rebuilt over the amended serving table (updated_at replaces received_at).
WITH serving AS (
    WITH base AS (
        SELECT DISTINCT * FROM purchases
    ),
    latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY purchase_id
                                         ORDER BY changed_at DESC, change_id DESC) AS k
            FROM purchase_amendments
        ) WHERE k = 1
    )
    SELECT purchase_id, customer_id, age, gender, item, category, amount_usd, state, season, rating,
           subscribed, shipping_type, discount_applied, promo_code_used, previous_purchases,
           purchase_frequency, size_label, color, payment_method, purchased_at,
           received_at AS updated_at
    FROM base
    WHERE purchase_id NOT IN (SELECT purchase_id FROM latest)
    UNION ALL
    SELECT purchase_id, customer_id, age, gender, item, category, amount_usd, state, season, rating,
           subscribed, shipping_type, discount_applied, promo_code_used, previous_purchases,
           purchase_frequency, size_label, color, payment_method, purchased_at,
           changed_at AS updated_at
    FROM latest
    WHERE op = 'upsert'
),
raw AS (
    SELECT * REPLACE (CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating)
    FROM serving
),
rated AS (
    SELECT category, rating,
           row_number() OVER (PARTITION BY category ORDER BY rating) - 1 AS r,
           count(*) OVER (PARTITION BY category) AS n
    FROM raw
    WHERE rating IS NOT NULL AND category IS NOT NULL
),
medians AS (
    SELECT category,
           (min(rating) FILTER (WHERE r = (n - 1) // 2)
            + min(rating) FILTER (WHERE r = n // 2)) / 2 AS median_rating
    FROM rated
    GROUP BY category
),
edges AS (
    SELECT quantile_cont(age, 0.25) AS e1, quantile_cont(age, 0.5) AS e2,
           quantile_cont(age, 0.75) AS e3
    FROM raw
)
SELECT raw.purchase_id, raw.customer_id, raw.age, raw.gender, raw.item, raw.category,
       raw.amount_usd, raw.state, raw.season,
       coalesce(raw.rating, medians.median_rating) AS rating,
       raw.subscribed, raw.shipping_type, raw.discount_applied, raw.previous_purchases,
       raw.purchase_frequency, raw.size_label, raw.color, raw.payment_method,
       raw.purchased_at, raw.updated_at,
       CASE WHEN raw.age IS NULL THEN NULL
            WHEN raw.age <= edges.e1 THEN '青年'
            WHEN raw.age <= edges.e2 THEN '成年'
            WHEN raw.age <= edges.e3 THEN '中年'
            ELSE '老年' END AS age_group,
       CAST(CASE raw.purchase_frequency
            WHEN '每周' THEN 7 WHEN '每两周' THEN 14 WHEN '双周' THEN 14
            WHEN '每月' THEN 30 WHEN '每季' THEN 90 WHEN '每三个月' THEN 90
            WHEN '每年' THEN 365 END AS BIGINT) AS purchase_frequency_days,
       CASE WHEN raw.previous_purchases = 1 THEN '新客户'
            WHEN raw.previous_purchases <= 10 THEN '回头客'
            ELSE '忠实客户' END AS customer_tier
FROM raw
LEFT JOIN medians ON raw.category = medians.category
CROSS JOIN edges
