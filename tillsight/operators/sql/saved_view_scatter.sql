SELECT v.view_id, tx.age, tx.amount_usd, count(*) AS n
FROM saved_views v JOIN tx
  ON (coalesce(len(v.genders), 0) = 0 OR list_contains(v.genders, tx.gender))
 AND (coalesce(len(v.categories), 0) = 0 OR list_contains(v.categories, tx.category))
 AND (coalesce(len(v.seasons), 0) = 0 OR list_contains(v.seasons, tx.season))
 AND (coalesce(len(v.tiers), 0) = 0 OR list_contains(v.tiers, tx.customer_tier))
GROUP BY v.view_id, tx.age, tx.amount_usd
