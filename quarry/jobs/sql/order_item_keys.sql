-- Strict hashed key over item id, order id and sku.
SELECT id, md5(id || '||' || order_id || '||' || sku) AS surrogate_key FROM shop_order_items
