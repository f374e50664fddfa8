-- The cleaned table as read back from CSV: an empty string reads back as null.
SELECT * REPLACE (nullif(gender, '') AS gender, nullif(item, '') AS item,
                  nullif(category, '') AS category, nullif(state, '') AS state,
                  nullif(season, '') AS season, nullif(subscribed, '') AS subscribed,
                  nullif(shipping_type, '') AS shipping_type,
                  nullif(discount_applied, '') AS discount_applied,
                  nullif(purchase_frequency, '') AS purchase_frequency,
                  nullif(size_label, '') AS size_label, nullif(color, '') AS color,
                  nullif(payment_method, '') AS payment_method)
FROM tx
