SELECT * EXCLUDE (promo_code_used) FROM purchases
