WITH d AS (SELECT DISTINCT * FROM purchases)
SELECT CASE WHEN previous_purchases = 1 THEN '新客户' WHEN previous_purchases <= 10 THEN '回头客'
            ELSE '忠实客户' END AS customer_tier,
       count(*) AS n_purchases
FROM d
GROUP BY 1
