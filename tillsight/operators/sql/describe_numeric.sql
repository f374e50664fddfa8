-- Quartiles interpolate between the order statistics at floor and ceil of q*(n-1).
SELECT 'purchase_id' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       CASE WHEN floor(min((0.25 * (c - 1)))) = ceil(min((0.25 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.25 * (c - 1)))) - min((0.25 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) + (min((0.25 * (c - 1))) - floor(min((0.25 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) END AS p25, CASE WHEN floor(min((0.5 * (c - 1)))) = ceil(min((0.5 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.5 * (c - 1)))) - min((0.5 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) + (min((0.5 * (c - 1))) - floor(min((0.5 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) END AS p50, CASE WHEN floor(min((0.75 * (c - 1)))) = ceil(min((0.75 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.75 * (c - 1)))) - min((0.75 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) + (min((0.75 * (c - 1))) - floor(min((0.75 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) END AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM (SELECT purchase_id AS v, row_number() OVER (ORDER BY purchase_id) - 1 AS r, count(purchase_id) OVER () AS c
      FROM purchases WHERE purchase_id IS NOT NULL)
UNION ALL
SELECT 'customer_id' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       CASE WHEN floor(min((0.25 * (c - 1)))) = ceil(min((0.25 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.25 * (c - 1)))) - min((0.25 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) + (min((0.25 * (c - 1))) - floor(min((0.25 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) END AS p25, CASE WHEN floor(min((0.5 * (c - 1)))) = ceil(min((0.5 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.5 * (c - 1)))) - min((0.5 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) + (min((0.5 * (c - 1))) - floor(min((0.5 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) END AS p50, CASE WHEN floor(min((0.75 * (c - 1)))) = ceil(min((0.75 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.75 * (c - 1)))) - min((0.75 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) + (min((0.75 * (c - 1))) - floor(min((0.75 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) END AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM (SELECT customer_id AS v, row_number() OVER (ORDER BY customer_id) - 1 AS r, count(customer_id) OVER () AS c
      FROM purchases WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'age' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       CASE WHEN floor(min((0.25 * (c - 1)))) = ceil(min((0.25 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.25 * (c - 1)))) - min((0.25 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) + (min((0.25 * (c - 1))) - floor(min((0.25 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) END AS p25, CASE WHEN floor(min((0.5 * (c - 1)))) = ceil(min((0.5 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.5 * (c - 1)))) - min((0.5 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) + (min((0.5 * (c - 1))) - floor(min((0.5 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) END AS p50, CASE WHEN floor(min((0.75 * (c - 1)))) = ceil(min((0.75 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.75 * (c - 1)))) - min((0.75 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) + (min((0.75 * (c - 1))) - floor(min((0.75 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) END AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM (SELECT age AS v, row_number() OVER (ORDER BY age) - 1 AS r, count(age) OVER () AS c
      FROM purchases WHERE age IS NOT NULL)
UNION ALL
SELECT 'amount_usd' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       CASE WHEN floor(min((0.25 * (c - 1)))) = ceil(min((0.25 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.25 * (c - 1)))) - min((0.25 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) + (min((0.25 * (c - 1))) - floor(min((0.25 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) END AS p25, CASE WHEN floor(min((0.5 * (c - 1)))) = ceil(min((0.5 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.5 * (c - 1)))) - min((0.5 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) + (min((0.5 * (c - 1))) - floor(min((0.5 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) END AS p50, CASE WHEN floor(min((0.75 * (c - 1)))) = ceil(min((0.75 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.75 * (c - 1)))) - min((0.75 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) + (min((0.75 * (c - 1))) - floor(min((0.75 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) END AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM (SELECT amount_usd AS v, row_number() OVER (ORDER BY amount_usd) - 1 AS r, count(amount_usd) OVER () AS c
      FROM purchases WHERE amount_usd IS NOT NULL)
UNION ALL
SELECT 'rating' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       CASE WHEN floor(min((0.25 * (c - 1)))) = ceil(min((0.25 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.25 * (c - 1)))) - min((0.25 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) + (min((0.25 * (c - 1))) - floor(min((0.25 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) END AS p25, CASE WHEN floor(min((0.5 * (c - 1)))) = ceil(min((0.5 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.5 * (c - 1)))) - min((0.5 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) + (min((0.5 * (c - 1))) - floor(min((0.5 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) END AS p50, CASE WHEN floor(min((0.75 * (c - 1)))) = ceil(min((0.75 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.75 * (c - 1)))) - min((0.75 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) + (min((0.75 * (c - 1))) - floor(min((0.75 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) END AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM (SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS v, row_number() OVER (ORDER BY CASE WHEN isnan(rating) THEN NULL ELSE rating END) - 1 AS r, count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) OVER () AS c
      FROM purchases WHERE CASE WHEN isnan(rating) THEN NULL ELSE rating END IS NOT NULL)
UNION ALL
SELECT 'previous_purchases' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS DOUBLE) AS min,
       CASE WHEN floor(min((0.25 * (c - 1)))) = ceil(min((0.25 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.25 * (c - 1)))) - min((0.25 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.25 * (c - 1)))) + (min((0.25 * (c - 1))) - floor(min((0.25 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.25 * (c - 1)))) END AS p25, CASE WHEN floor(min((0.5 * (c - 1)))) = ceil(min((0.5 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.5 * (c - 1)))) - min((0.5 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.5 * (c - 1)))) + (min((0.5 * (c - 1))) - floor(min((0.5 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.5 * (c - 1)))) END AS p50, CASE WHEN floor(min((0.75 * (c - 1)))) = ceil(min((0.75 * (c - 1)))) OR min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) = min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) THEN CAST(min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) AS DOUBLE) ELSE (ceil(min((0.75 * (c - 1)))) - min((0.75 * (c - 1)))) * min(v) FILTER (WHERE r = floor((0.75 * (c - 1)))) + (min((0.75 * (c - 1))) - floor(min((0.75 * (c - 1))))) * min(v) FILTER (WHERE r = ceil((0.75 * (c - 1)))) END AS p75,
       CAST(max(v) AS DOUBLE) AS max
FROM (SELECT previous_purchases AS v, row_number() OVER (ORDER BY previous_purchases) - 1 AS r, count(previous_purchases) OVER () AS c
      FROM purchases WHERE previous_purchases IS NOT NULL)
