WITH g AS (
    SELECT category, item, count(customer_id) AS n_orders
    FROM tx
    GROUP BY category, item
),
r AS (
    SELECT CAST(row_number() OVER (PARTITION BY category
                                   ORDER BY n_orders DESC, item ASC NULLS FIRST) AS BIGINT) AS item_rank,
           category, item, n_orders
    FROM g
)
SELECT item_rank, category, item, n_orders
FROM r
WHERE item_rank <= 3
ORDER BY category ASC NULLS FIRST, item_rank
