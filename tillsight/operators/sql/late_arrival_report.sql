SELECT CAST(purchased_at AS DATE) AS purchase_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(purchased_at) > 86400000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(purchased_at)) / 3600000000.0 AS max_delay_hours
FROM purchases
GROUP BY 1
ORDER BY 1
