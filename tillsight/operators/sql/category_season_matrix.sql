SELECT category,
       CAST(sum(amount_usd) FILTER (WHERE season = '春季') AS BIGINT) AS spring,
       CAST(sum(amount_usd) FILTER (WHERE season = '夏季') AS BIGINT) AS summer,
       CAST(sum(amount_usd) FILTER (WHERE season = '秋季') AS BIGINT) AS autumn,
       CAST(sum(amount_usd) FILTER (WHERE season = '冬季') AS BIGINT) AS winter
FROM tx
GROUP BY category
ORDER BY category ASC NULLS FIRST
