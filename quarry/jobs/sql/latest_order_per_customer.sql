-- Each customer's most recent order, ties to the smallest id.
SELECT id, store_id, customer, subtotal, tax_paid, order_total, ordered_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY ordered_at DESC, id) AS rn
      FROM shop_orders)
WHERE rn = 1
