SELECT age_group, min(age) AS min_age, max(age) AS max_age, count(*) AS n_customers
FROM tx
GROUP BY age_group
ORDER BY min_age ASC NULLS LAST, age_group ASC NULLS FIRST
