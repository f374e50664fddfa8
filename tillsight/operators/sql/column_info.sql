-- Position, name, type and present-value count of every raw column.
SELECT 1 AS position, 'purchase_id' AS column_name, 'bigint' AS data_type, count(purchase_id) AS n_non_null FROM purchases
UNION ALL
SELECT 2 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, count(customer_id) AS n_non_null FROM purchases
UNION ALL
SELECT 3 AS position, 'age' AS column_name, 'bigint' AS data_type, count(age) AS n_non_null FROM purchases
UNION ALL
SELECT 4 AS position, 'gender' AS column_name, 'string' AS data_type, count(gender) AS n_non_null FROM purchases
UNION ALL
SELECT 5 AS position, 'item' AS column_name, 'string' AS data_type, count(item) AS n_non_null FROM purchases
UNION ALL
SELECT 6 AS position, 'category' AS column_name, 'string' AS data_type, count(category) AS n_non_null FROM purchases
UNION ALL
SELECT 7 AS position, 'amount_usd' AS column_name, 'bigint' AS data_type, count(amount_usd) AS n_non_null FROM purchases
UNION ALL
SELECT 8 AS position, 'state' AS column_name, 'string' AS data_type, count(state) AS n_non_null FROM purchases
UNION ALL
SELECT 9 AS position, 'season' AS column_name, 'string' AS data_type, count(season) AS n_non_null FROM purchases
UNION ALL
SELECT 10 AS position, 'rating' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS n_non_null FROM purchases
UNION ALL
SELECT 11 AS position, 'subscribed' AS column_name, 'string' AS data_type, count(subscribed) AS n_non_null FROM purchases
UNION ALL
SELECT 12 AS position, 'shipping_type' AS column_name, 'string' AS data_type, count(shipping_type) AS n_non_null FROM purchases
UNION ALL
SELECT 13 AS position, 'discount_applied' AS column_name, 'string' AS data_type, count(discount_applied) AS n_non_null FROM purchases
UNION ALL
SELECT 14 AS position, 'promo_code_used' AS column_name, 'string' AS data_type, count(promo_code_used) AS n_non_null FROM purchases
UNION ALL
SELECT 15 AS position, 'previous_purchases' AS column_name, 'bigint' AS data_type, count(previous_purchases) AS n_non_null FROM purchases
UNION ALL
SELECT 16 AS position, 'purchase_frequency' AS column_name, 'string' AS data_type, count(purchase_frequency) AS n_non_null FROM purchases
UNION ALL
SELECT 17 AS position, 'size_label' AS column_name, 'string' AS data_type, count(size_label) AS n_non_null FROM purchases
UNION ALL
SELECT 18 AS position, 'color' AS column_name, 'string' AS data_type, count(color) AS n_non_null FROM purchases
UNION ALL
SELECT 19 AS position, 'payment_method' AS column_name, 'string' AS data_type, count(payment_method) AS n_non_null FROM purchases
UNION ALL
SELECT 20 AS position, 'purchased_at' AS column_name, 'timestamp' AS data_type, count(purchased_at) AS n_non_null FROM purchases
UNION ALL
SELECT 21 AS position, 'received_at' AS column_name, 'timestamp' AS data_type, count(received_at) AS n_non_null FROM purchases
