SELECT purchase_id, 'no_customer' AS reason FROM purchases WHERE customer_id IS NULL
UNION ALL
SELECT purchase_id, 'bad_amount' AS reason FROM purchases WHERE amount_usd IS NULL OR amount_usd <= 0
UNION ALL
SELECT purchase_id, 'bad_age' AS reason FROM purchases WHERE age IS NULL OR age NOT BETWEEN 1 AND 110
UNION ALL
SELECT purchase_id, 'bad_rating' AS reason FROM purchases WHERE coalesce(isnan(rating), false) OR (rating IS NOT NULL AND rating NOT BETWEEN 1.0 AND 5.0)
UNION ALL
SELECT purchase_id, 'bad_previous' AS reason FROM purchases WHERE previous_purchases IS NULL OR previous_purchases < 1
UNION ALL
SELECT purchase_id, 'bad_frequency' AS reason FROM purchases WHERE NOT coalesce(purchase_frequency IN ('每周', '每两周', '双周', '每月', '每季', '每三个月', '每年'), false)
UNION ALL
SELECT purchase_id, 'unknown_item' AS reason FROM purchases WHERE item IS NULL OR item NOT IN (SELECT item FROM item_catalog)
UNION ALL
SELECT purchase_id, 'flag_mismatch' AS reason FROM purchases WHERE NOT coalesce(promo_code_used = discount_applied, false)
