-- Items whose order id matches no order.
SELECT id, order_id, sku
FROM shop_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = i.order_id)
