SELECT * FROM tx
