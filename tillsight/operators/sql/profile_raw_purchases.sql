SELECT 'purchase_id' AS column_name, 'bigint' AS data_type, count(purchase_id) AS n_non_null, count(*) FILTER (WHERE purchase_id IS NULL) AS n_null, count(DISTINCT purchase_id) AS n_distinct FROM purchases
UNION ALL
SELECT 'customer_id' AS column_name, 'bigint' AS data_type, count(customer_id) AS n_non_null, count(*) FILTER (WHERE customer_id IS NULL) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM purchases
UNION ALL
SELECT 'age' AS column_name, 'bigint' AS data_type, count(age) AS n_non_null, count(*) FILTER (WHERE age IS NULL) AS n_null, count(DISTINCT age) AS n_distinct FROM purchases
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, count(gender) AS n_non_null, count(*) FILTER (WHERE gender IS NULL) AS n_null, count(DISTINCT gender) AS n_distinct FROM purchases
UNION ALL
SELECT 'item' AS column_name, 'string' AS data_type, count(item) AS n_non_null, count(*) FILTER (WHERE item IS NULL) AS n_null, count(DISTINCT item) AS n_distinct FROM purchases
UNION ALL
SELECT 'category' AS column_name, 'string' AS data_type, count(category) AS n_non_null, count(*) FILTER (WHERE category IS NULL) AS n_null, count(DISTINCT category) AS n_distinct FROM purchases
UNION ALL
SELECT 'amount_usd' AS column_name, 'bigint' AS data_type, count(amount_usd) AS n_non_null, count(*) FILTER (WHERE amount_usd IS NULL) AS n_null, count(DISTINCT amount_usd) AS n_distinct FROM purchases
UNION ALL
SELECT 'state' AS column_name, 'string' AS data_type, count(state) AS n_non_null, count(*) FILTER (WHERE state IS NULL) AS n_null, count(DISTINCT state) AS n_distinct FROM purchases
UNION ALL
SELECT 'season' AS column_name, 'string' AS data_type, count(season) AS n_non_null, count(*) FILTER (WHERE season IS NULL) AS n_null, count(DISTINCT season) AS n_distinct FROM purchases
UNION ALL
SELECT 'rating' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS n_non_null, count(*) FILTER (WHERE CASE WHEN isnan(rating) THEN NULL ELSE rating END IS NULL) AS n_null, count(DISTINCT CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS n_distinct FROM purchases
UNION ALL
SELECT 'subscribed' AS column_name, 'string' AS data_type, count(subscribed) AS n_non_null, count(*) FILTER (WHERE subscribed IS NULL) AS n_null, count(DISTINCT subscribed) AS n_distinct FROM purchases
UNION ALL
SELECT 'shipping_type' AS column_name, 'string' AS data_type, count(shipping_type) AS n_non_null, count(*) FILTER (WHERE shipping_type IS NULL) AS n_null, count(DISTINCT shipping_type) AS n_distinct FROM purchases
UNION ALL
SELECT 'discount_applied' AS column_name, 'string' AS data_type, count(discount_applied) AS n_non_null, count(*) FILTER (WHERE discount_applied IS NULL) AS n_null, count(DISTINCT discount_applied) AS n_distinct FROM purchases
UNION ALL
SELECT 'promo_code_used' AS column_name, 'string' AS data_type, count(promo_code_used) AS n_non_null, count(*) FILTER (WHERE promo_code_used IS NULL) AS n_null, count(DISTINCT promo_code_used) AS n_distinct FROM purchases
UNION ALL
SELECT 'previous_purchases' AS column_name, 'bigint' AS data_type, count(previous_purchases) AS n_non_null, count(*) FILTER (WHERE previous_purchases IS NULL) AS n_null, count(DISTINCT previous_purchases) AS n_distinct FROM purchases
UNION ALL
SELECT 'purchase_frequency' AS column_name, 'string' AS data_type, count(purchase_frequency) AS n_non_null, count(*) FILTER (WHERE purchase_frequency IS NULL) AS n_null, count(DISTINCT purchase_frequency) AS n_distinct FROM purchases
UNION ALL
SELECT 'size_label' AS column_name, 'string' AS data_type, count(size_label) AS n_non_null, count(*) FILTER (WHERE size_label IS NULL) AS n_null, count(DISTINCT size_label) AS n_distinct FROM purchases
UNION ALL
SELECT 'color' AS column_name, 'string' AS data_type, count(color) AS n_non_null, count(*) FILTER (WHERE color IS NULL) AS n_null, count(DISTINCT color) AS n_distinct FROM purchases
UNION ALL
SELECT 'payment_method' AS column_name, 'string' AS data_type, count(payment_method) AS n_non_null, count(*) FILTER (WHERE payment_method IS NULL) AS n_null, count(DISTINCT payment_method) AS n_distinct FROM purchases
UNION ALL
SELECT 'purchased_at' AS column_name, 'timestamp' AS data_type, count(purchased_at) AS n_non_null, count(*) FILTER (WHERE purchased_at IS NULL) AS n_null, count(DISTINCT purchased_at) AS n_distinct FROM purchases
UNION ALL
SELECT 'received_at' AS column_name, 'timestamp' AS data_type, count(received_at) AS n_non_null, count(*) FILTER (WHERE received_at IS NULL) AS n_null, count(DISTINCT received_at) AS n_distinct FROM purchases
