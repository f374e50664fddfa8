SELECT count(*) FILTER (WHERE NOT coalesce(promo_code_used = discount_applied, false)) = 0 AS all_equal,
       count(*) FILTER (WHERE NOT coalesce(promo_code_used = discount_applied, false)) AS n_mismatch
FROM purchases
