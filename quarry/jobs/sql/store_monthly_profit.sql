-- Gross profit per store and month of order.
WITH known AS (
    SELECT sku, price, coalesce((SELECT sum(cost) FROM shop_supplies s WHERE s.sku = p.sku), 0) AS cost
    FROM shop_products p
), once AS (
    SELECT DISTINCT id, store_id, CAST(date_trunc('month', ordered_at) AS DATE) AS order_month FROM shop_orders
), sums AS (
    SELECT store_id, order_month, count(i.id) AS units, coalesce(sum(price), 0) AS price, coalesce(sum(cost), 0) AS cost
    FROM once o LEFT JOIN shop_order_items i ON i.order_id = o.id LEFT JOIN known k ON k.sku = i.sku
    GROUP BY ALL
)
SELECT store_id, order_month, s.name AS store_name, units, CAST(price / 100 AS DECIMAL(26, 2)) AS revenue,
       CAST(cost / 100 AS DECIMAL(26, 2)) AS supply_cost, CAST((price - cost) / 100 AS DECIMAL(26, 2)) AS gross_profit,
       CASE WHEN price <> 0 THEN (price - cost) / price END AS margin
FROM sums LEFT JOIN shop_stores s ON s.id = store_id
