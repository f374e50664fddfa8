SELECT (SELECT count(*) FROM purchases WHERE rating IS NULL OR coalesce(isnan(rating), false)) AS n_null_before,
       (SELECT count(*) FROM tx WHERE rating IS NULL) AS n_null_after
