WITH pairs AS (
SELECT 'gender' AS column_name, gender AS value FROM purchases
UNION ALL
SELECT 'item' AS column_name, item AS value FROM purchases
UNION ALL
SELECT 'category' AS column_name, category AS value FROM purchases
UNION ALL
SELECT 'state' AS column_name, state AS value FROM purchases
UNION ALL
SELECT 'season' AS column_name, season AS value FROM purchases
UNION ALL
SELECT 'subscribed' AS column_name, subscribed AS value FROM purchases
UNION ALL
SELECT 'shipping_type' AS column_name, shipping_type AS value FROM purchases
UNION ALL
SELECT 'discount_applied' AS column_name, discount_applied AS value FROM purchases
UNION ALL
SELECT 'promo_code_used' AS column_name, promo_code_used AS value FROM purchases
UNION ALL
SELECT 'purchase_frequency' AS column_name, purchase_frequency AS value FROM purchases
UNION ALL
SELECT 'size_label' AS column_name, size_label AS value FROM purchases
UNION ALL
SELECT 'color' AS column_name, color AS value FROM purchases
UNION ALL
SELECT 'payment_method' AS column_name, payment_method AS value FROM purchases
),
counts AS (
    SELECT column_name, value, count(*) AS k FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2
),
names AS (
    SELECT unnest(['gender', 'item', 'category', 'state', 'season', 'subscribed', 'shipping_type', 'discount_applied', 'promo_code_used', 'purchase_frequency', 'size_label', 'color', 'payment_method']) AS column_name
),
s AS (
    SELECT column_name, sum(k) AS n, count(*) AS n_unique,
           first(value ORDER BY k DESC, value) AS top, max(k) AS freq
    FROM counts GROUP BY column_name
)
SELECT names.column_name, CAST(coalesce(s.n, 0) AS BIGINT) AS n, coalesce(s.n_unique, 0) AS n_unique,
       s.top, s.freq
FROM names LEFT JOIN s ON names.column_name = s.column_name
