WITH d AS (SELECT DISTINCT * FROM purchases),
t AS (
    SELECT CAST(purchased_at AS DATE) AS purchase_date, category, amount_usd,
           epoch_us(received_at) < (date_diff('day', DATE '1970-01-01', CAST(purchased_at AS DATE)) + 3)
                                   * 86400000000 AS on_time
    FROM d
)
SELECT purchase_date, category,
       count(*) FILTER (WHERE on_time) AS n_orders,
       CAST(sum(amount_usd) FILTER (WHERE on_time) AS BIGINT) AS total_revenue,
       count(*) FILTER (WHERE NOT on_time) AS n_too_late
FROM t
GROUP BY purchase_date, category
