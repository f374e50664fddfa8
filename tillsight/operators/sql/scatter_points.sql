SELECT age, amount_usd, count(*) AS n
FROM tx
GROUP BY age, amount_usd
