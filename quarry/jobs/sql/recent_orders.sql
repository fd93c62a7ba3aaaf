-- Orders since 2024-08-24 00:00 (seven days before 2024-08-31), no upper bound.
SELECT * FROM shop_orders WHERE ordered_at >= TIMESTAMP '2024-08-24 00:00:00'
