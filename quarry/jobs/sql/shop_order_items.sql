-- Order-item mart.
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
)
SELECT * FROM order_items
