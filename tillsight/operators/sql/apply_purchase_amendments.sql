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
