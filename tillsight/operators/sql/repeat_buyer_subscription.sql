SELECT subscribed,
       count(customer_id) AS n_customers,
       sign(sum(previous_purchases))
           * CAST((20000 * abs(sum(previous_purchases)) + count(previous_purchases))
                  // (2 * count(previous_purchases)) AS DOUBLE) / 10000 AS avg_previous_purchases
FROM tx
WHERE previous_purchases > 5
GROUP BY subscribed
