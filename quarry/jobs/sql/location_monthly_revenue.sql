-- Orders, customers and money per store and month, each order once.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT store_id AS location_id, CAST(date_trunc('month', ordered_at) AS DATE) AS revenue_month,
       count(*) AS orders, count(DISTINCT customer) AS customers,
       CAST(sum(subtotal) / 100.0 AS DECIMAL(26,2)) AS subtotal,
       CAST(sum(tax_paid) / 100.0 AS DECIMAL(26,2)) AS tax_paid,
       CAST(sum(order_total) / 100.0 AS DECIMAL(26,2)) AS order_total,
       sum(order_total) / 100.0 / count(*) AS avg_order_total
FROM o
GROUP BY 1, 2
