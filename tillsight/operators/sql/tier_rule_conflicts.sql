WITH t AS (
    SELECT purchase_id, previous_purchases,
           CASE WHEN previous_purchases = 1 THEN '新客户' WHEN previous_purchases <= 10 THEN '回头客'
                ELSE '忠实客户' END AS feature_tier,
           CASE WHEN previous_purchases = 1 THEN '新客户'
                WHEN previous_purchases BETWEEN 2 AND 10 THEN '回头客'
                ELSE '忠实客户' END AS report_tier
    FROM purchases
)
SELECT * FROM t WHERE feature_tier <> report_tier
