-- Orders and money per store per day, each order once.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT store_id, CAST(ordered_at AS DATE) AS order_date, count(*) AS orders,
       CAST(sum(subtotal) / 100.0 AS DECIMAL(26,2)) AS subtotal,
       CAST(sum(tax_paid) / 100.0 AS DECIMAL(26,2)) AS tax_paid,
       CAST(sum(order_total) / 100.0 AS DECIMAL(26,2)) AS order_total
FROM o
GROUP BY 1, 2
