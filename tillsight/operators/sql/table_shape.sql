SELECT count(*) AS n_rows, CAST(21 AS INTEGER) AS n_columns
FROM purchases
