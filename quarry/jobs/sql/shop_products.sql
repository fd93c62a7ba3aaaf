-- Product mart.
WITH products AS (
    SELECT sku AS product_id, name AS product_name, type AS product_type,
           description AS product_description,
           CAST(price / 100.0 AS DECIMAL(16,2)) AS product_price,
           coalesce(type = 'jaffle', false) AS is_food_item,
           coalesce(type = 'beverage', false) AS is_drink_item
    FROM shop_products
)
SELECT * FROM products
