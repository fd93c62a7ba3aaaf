-- Violations and status of each declared shop data test.
WITH stg_orders AS (
    SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
           subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
           CAST(subtotal / 100.0 AS DECIMAL(16,2)) AS subtotal,
           CAST(tax_paid / 100.0 AS DECIMAL(16,2)) AS tax_paid,
           CAST(order_total / 100.0 AS DECIMAL(16,2)) AS order_total,
           CAST(ordered_at AS DATE) AS order_date
    FROM shop_orders
),
stg_items AS (
    SELECT id AS order_item_id, order_id, sku AS product_id FROM shop_order_items
),
products AS (
    SELECT sku AS product_id, name AS product_name, type AS product_type,
           description AS product_description,
           CAST(price / 100.0 AS DECIMAL(16,2)) AS product_price,
           coalesce(type = 'jaffle', false) AS is_food_item,
           coalesce(type = 'beverage', false) AS is_drink_item
    FROM shop_products
),
supplies AS (
    SELECT md5(concat_ws('-', coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(sku AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS supply_uuid,
           id AS supply_id, sku AS product_id, name AS supply_name,
           CAST(cost / 100.0 AS DECIMAL(16,2)) AS supply_cost,
           perishable AS is_perishable_supply
    FROM shop_supplies
),
order_items AS (
    SELECT i.order_item_id, i.order_id, i.product_id, o.order_date, p.product_name,
           p.product_price, p.is_food_item, p.is_drink_item, c.supply_cost
    FROM stg_items i
    LEFT JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN (SELECT product_id, CAST(sum(supply_cost) AS DECIMAL(16,2)) AS supply_cost
               FROM supplies GROUP BY 1) c ON i.product_id = c.product_id
),
orders AS (
    SELECT o.*, s.order_cost, s.order_items_subtotal, s.count_food_items, s.count_drink_items,
           s.count_order_items,
           s.count_food_items > 0 AS is_food_order,
           s.count_drink_items > 0 AS is_drink_order,
           row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id) AS customer_order_number
    FROM stg_orders o
    LEFT JOIN (SELECT order_id,
                      CAST(sum(supply_cost) AS DECIMAL(16,2)) AS order_cost,
                      CAST(sum(product_price) AS DECIMAL(16,2)) AS order_items_subtotal,
                      count(*) FILTER (WHERE is_food_item) AS count_food_items,
                      count(*) FILTER (WHERE is_drink_item) AS count_drink_items,
                      count(*) AS count_order_items
               FROM order_items GROUP BY 1) s ON o.order_id = s.order_id
),
customers AS (
    SELECT c.ID AS customer_id, c.NAME AS customer_name, s.count_lifetime_orders,
           s.first_order_date, s.last_order_date, s.lifetime_spend_pretax, s.lifetime_tax_paid,
           s.lifetime_spend,
           CASE WHEN s.count_lifetime_orders > 1 THEN 'returning' ELSE 'new' END AS customer_type
    FROM shop_customers c
    LEFT JOIN (SELECT customer_id, count(DISTINCT order_id) AS count_lifetime_orders,
                      min(order_date) AS first_order_date, max(order_date) AS last_order_date,
                      CAST(sum(subtotal) AS DECIMAL(26,2)) AS lifetime_spend_pretax,
                      CAST(sum(tax_paid) AS DECIMAL(26,2)) AS lifetime_tax_paid,
                      CAST(sum(order_total) AS DECIMAL(26,2)) AS lifetime_spend
               FROM orders GROUP BY 1) s ON c.ID = s.customer_id
)
, v AS (
    SELECT 'stg_orders:order_id:not_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM stg_orders
    UNION ALL SELECT 'stg_orders:order_id:unique', count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_orders:order_total - tax_paid = subtotal', count(*) FILTER (WHERE NOT (order_total - tax_paid = subtotal)) FROM stg_orders
    UNION ALL SELECT 'stg_order_items:order_item_id:not_null', count(*) FILTER (WHERE order_item_id IS NULL) FROM stg_items
    UNION ALL SELECT 'stg_order_items:order_item_id:unique', count(*) FROM (SELECT order_item_id FROM stg_items WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_order_items:order_id:not_null', count(*) FILTER (WHERE order_id IS NULL) FROM stg_items
    UNION ALL SELECT 'stg_order_items:order_id:relationship', count(*) FROM stg_items i WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
    UNION ALL SELECT 'orders:order_id:not_null', count(*) FILTER (WHERE order_id IS NULL) FROM orders
    UNION ALL SELECT 'orders:order_id:unique', count(*) FROM (SELECT order_id FROM orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'orders:order_items_subtotal = subtotal', count(*) FILTER (WHERE NOT (order_items_subtotal = subtotal)) FROM orders
    UNION ALL SELECT 'orders:order_total = subtotal + tax_paid', count(*) FILTER (WHERE NOT (order_total = subtotal + tax_paid)) FROM orders
    UNION ALL SELECT 'customers:customer_id:not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
    UNION ALL SELECT 'customers:customer_id:unique', count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'customers:lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend', count(*) FILTER (WHERE NOT (lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend)) FROM customers
    UNION ALL SELECT 'customers:customer_type:accepted_values', count(*) FILTER (WHERE customer_type NOT IN ('new', 'returning')) FROM customers
)
SELECT check_name, violations, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM v
