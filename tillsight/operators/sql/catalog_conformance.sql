WITH pairs AS (SELECT item, category, count(*) AS n FROM purchases GROUP BY item, category)
SELECT p.item, p.category,
       CASE WHEN c.item IS NULL THEN 'unknown_item' ELSE 'category_mismatch' END AS issue, p.n
FROM pairs p LEFT JOIN item_catalog c ON p.item = c.item
WHERE c.item IS NULL OR p.category IS NULL OR p.category <> c.category
