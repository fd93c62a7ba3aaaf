-- Units and revenue per product per day.
WITH o AS (SELECT DISTINCT id, CAST(ordered_at AS DATE) AS order_date FROM shop_orders)
SELECT o.order_date, i.sku, count(*) AS units, CAST(sum(p.price) AS BIGINT) AS revenue_cents
FROM shop_order_items i
JOIN o ON i.order_id = o.id
LEFT JOIN shop_products p ON i.sku = p.sku
GROUP BY 1, 2
