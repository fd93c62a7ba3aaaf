-- Violations of the shop's key and relationship tests.
WITH keys(name, value) AS (
    SELECT 'order_items:order_item_id', id FROM shop_order_items
    UNION ALL SELECT 'products:product_id', sku FROM shop_products
    UNION ALL SELECT 'supplies:supply_uuid', coalesce(id, '<null>') || '-' || coalesce(sku, '<null>') FROM shop_supplies
    UNION ALL SELECT 'customers:customer_id', ID FROM shop_customers
    UNION ALL SELECT 'locations:location_id', id FROM shop_stores
), per_value AS (
    SELECT name, value, count(*) AS n FROM keys GROUP BY ALL
), checks AS (
    SELECT name || ':not_null' AS check_name, coalesce(sum(n) FILTER (value IS NULL), 0) AS violations
    FROM per_value GROUP BY name
    UNION ALL
    SELECT name || ':unique', count(*) FILTER (value IS NOT NULL AND n > 1) FROM per_value GROUP BY name
    UNION ALL
    SELECT 'order_items:order_id:relationship', count(*) FROM shop_order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'orders:customer_id:relationship', count(*) FROM shop_orders
    WHERE customer IS NOT NULL AND customer NOT IN (SELECT ID FROM shop_customers WHERE ID IS NOT NULL)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
