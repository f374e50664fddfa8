WITH b AS (SELECT DISTINCT ON (purchase_id) purchase_id, purchased_at, category, amount_usd FROM purchases),
c AS (SELECT * FROM purchase_amendments
      QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY changed_at DESC, change_id DESC) = 1),
a AS (SELECT * FROM b WHERE purchase_id NOT IN (SELECT purchase_id FROM c)
      UNION ALL SELECT purchase_id, purchased_at, category, amount_usd FROM c WHERE op = 'upsert'),
s AS (SELECT purchase_id, false AS after, CAST(date_trunc('month', purchased_at) AS DATE) AS month, category, amount_usd FROM b
      UNION ALL SELECT purchase_id, true, CAST(date_trunc('month', purchased_at) AS DATE), category, amount_usd FROM a),
k AS (SELECT purchase_id FROM s GROUP BY purchase_id
      HAVING count(*) = 2 AND count(DISTINCT (coalesce(CAST(month AS VARCHAR), '-'), coalesce(category, '-'), coalesce(amount_usd, -99999))) = 1)
SELECT month, category, count(*) FILTER (WHERE NOT after) AS n_before, count(*) FILTER (WHERE after) AS n_after,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE NOT after), 0) AS BIGINT) AS revenue_before,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE after), 0) AS BIGINT) AS revenue_after,
       count(DISTINCT purchase_id) FILTER (WHERE purchase_id NOT IN (SELECT purchase_id FROM k)) AS n_changed
FROM s GROUP BY month, category
