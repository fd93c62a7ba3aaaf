-- Stores with name, tax rate and opening date.
SELECT id AS location_id, name AS location_name, tax_rate, CAST(opened_at AS DATE) AS opened_date
FROM shop_stores
