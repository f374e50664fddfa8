WITH l AS (
  SELECT * FROM purchases WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY purchased_at DESC, purchase_id DESC) = 1),
d AS (
  SELECT *, CASE purchase_frequency WHEN '每周' THEN 7 WHEN '每两周' THEN 14 WHEN '双周' THEN 14 WHEN '每月' THEN 30
                                    WHEN '每季' THEN 90 WHEN '每三个月' THEN 90 WHEN '每年' THEN 365 END AS days,
         CASE WHEN previous_purchases = 1 THEN '新客户' WHEN previous_purchases <= 10 THEN '回头客' ELSE '忠实客户' END AS customer_tier
  FROM l)
SELECT customer_tier, category, count(*) AS n_customers,
       count(*) FILTER (WHERE epoch_us((SELECT max(purchased_at) FROM purchases)) - epoch_us(purchased_at) > days * 86400000000) AS n_overdue
FROM d WHERE days IS NOT NULL GROUP BY ALL
