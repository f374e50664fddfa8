SELECT *
FROM purchases
ORDER BY purchase_id
LIMIT 5
