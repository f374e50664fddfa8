SELECT column_name, n_null
FROM (
SELECT 'purchase_id' AS column_name, count(*) FILTER (WHERE purchase_id IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'item' AS column_name, count(*) FILTER (WHERE item IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'amount_usd' AS column_name, count(*) FILTER (WHERE amount_usd IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'rating' AS column_name, count(*) FILTER (WHERE CASE WHEN isnan(rating) THEN NULL ELSE rating END IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'subscribed' AS column_name, count(*) FILTER (WHERE subscribed IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'shipping_type' AS column_name, count(*) FILTER (WHERE shipping_type IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'discount_applied' AS column_name, count(*) FILTER (WHERE discount_applied IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'promo_code_used' AS column_name, count(*) FILTER (WHERE promo_code_used IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'previous_purchases' AS column_name, count(*) FILTER (WHERE previous_purchases IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'purchase_frequency' AS column_name, count(*) FILTER (WHERE purchase_frequency IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'size_label' AS column_name, count(*) FILTER (WHERE size_label IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'color' AS column_name, count(*) FILTER (WHERE color IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'purchased_at' AS column_name, count(*) FILTER (WHERE purchased_at IS NULL) AS n_null FROM purchases
UNION ALL
SELECT 'received_at' AS column_name, count(*) FILTER (WHERE received_at IS NULL) AS n_null FROM purchases
)
WHERE n_null > 0
