SELECT customer_id, amount_usd, category, item
FROM tx
WHERE discount_applied = '是'
  AND amount_usd >= (SELECT avg(amount_usd) FROM tx)
