-- Orders breaking the total rule or the item-price rule.
SELECT 'total' AS rule, id, subtotal, tax_paid, order_total, CAST(NULL AS BIGINT) AS items_total
FROM shop_orders
WHERE subtotal + tax_paid <> order_total
UNION ALL
SELECT 'items', o.id, o.subtotal, o.tax_paid, o.order_total, t.items_total
FROM shop_orders o
JOIN (SELECT i.order_id, CAST(sum(p.price) AS BIGINT) AS items_total,
             count(*) FILTER (WHERE p.price IS NULL) AS unpriced
      FROM shop_order_items i LEFT JOIN shop_products p ON i.sku = p.sku
      GROUP BY 1) t ON o.id = t.order_id
WHERE t.unpriced = 0 AND o.subtotal <> t.items_total
