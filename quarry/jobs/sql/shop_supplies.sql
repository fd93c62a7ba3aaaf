-- Supply mart.
WITH supplies AS (
    SELECT md5(concat_ws('-', coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(sku AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS supply_uuid,
           id AS supply_id, sku AS product_id, name AS supply_name,
           CAST(cost / 100.0 AS DECIMAL(16,2)) AS supply_cost,
           perishable AS is_perishable_supply
    FROM shop_supplies
)
SELECT * FROM supplies
