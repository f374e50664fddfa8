WITH b AS (SELECT DISTINCT customer_id, trim(item, ' ') AS item FROM purchases WHERE customer_id IS NOT NULL AND item IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM b GROUP BY item)
SELECT x.item AS item_a, y.item AS item_b, count(*) AS n_both, any_value(p.n) AS n_a, any_value(q.n) AS n_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM b) / (CAST(any_value(p.n) AS DOUBLE) * any_value(q.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item < y.item
JOIN n p ON p.item = x.item JOIN n q ON q.item = y.item
GROUP BY x.item, y.item
