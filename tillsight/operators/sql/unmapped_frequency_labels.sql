SELECT purchase_frequency AS value, count(*) AS n
FROM purchases
WHERE NOT coalesce(purchase_frequency IN ('每周', '每两周', '双周', '每月', '每季', '每三个月', '每年'), false)
GROUP BY 1
ORDER BY n DESC, value ASC NULLS FIRST
