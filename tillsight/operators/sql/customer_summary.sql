WITH d AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS n_purchases, CAST(sum(amount_usd) AS BIGINT) AS total_spend,
       min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at,
       avg(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS avg_rating,
       first(previous_purchases ORDER BY purchased_at DESC, purchase_id DESC) AS latest_previous_purchases
FROM d
GROUP BY customer_id
