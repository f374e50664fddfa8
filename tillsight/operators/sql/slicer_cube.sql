SELECT gender, category, season, customer_tier,
       CAST(GROUPING(gender, category, season, customer_tier) AS INTEGER) AS grouping_id,
       count(*) AS n_transactions, CAST(sum(amount_usd) AS BIGINT) AS total_revenue
FROM tx
GROUP BY CUBE (gender, category, season, customer_tier)
