SELECT count(*) AS n_rows, count(DISTINCT state) AS n_states,
       count(DISTINCT category) AS n_categories, count(DISTINCT item) AS n_items
FROM tx
