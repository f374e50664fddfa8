WITH d AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL),
g AS (
    SELECT customer_id, count(*) AS n_purchases,
           first(purchase_frequency ORDER BY purchased_at DESC, purchase_id DESC) AS label,
           epoch_us(max(purchased_at)) - epoch_us(min(purchased_at)) AS span_us
    FROM d GROUP BY customer_id
)
SELECT customer_id, n_purchases,
       CAST(CASE label WHEN '每周' THEN 7 WHEN '每两周' THEN 14 WHEN '双周' THEN 14
            WHEN '每月' THEN 30 WHEN '每季' THEN 90 WHEN '每三个月' THEN 90
            WHEN '每年' THEN 365 END AS BIGINT) AS declared_days,
       span_us / 86400000000.0 / (n_purchases - 1) AS observed_gap_days
FROM g
WHERE n_purchases >= 2
