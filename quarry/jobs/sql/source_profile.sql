-- Rows, NULLs, blanks, distinct values and range of every column, from all values as text.
WITH cells AS (
    SELECT 'yellow_trips' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM yellow_trips) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'green_trips' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM green_trips) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'fhv_trips' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fhv_trips) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'taxi_zones' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_zones) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'plays_raw' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM plays_raw) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'roster' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM roster) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'team_seasons' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM team_seasons) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'shop_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'shop_order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'shop_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'shop_supplies' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_supplies) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'shop_stores' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_stores) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'contacts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM contacts) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), typed AS (
    SELECT cells.*, data_type = 'VARCHAR' AS is_text,
           CASE WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND value <> 'nan' THEN CAST(value AS DOUBLE) END AS number,
           CASE WHEN data_type IN ('DATE', 'TIMESTAMP') THEN CAST(value AS TIMESTAMP) END AS time
    FROM cells JOIN duckdb_columns() USING (table_name, column_name)
)
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (value IS NULL) AS nulls,
       count(*) FILTER (is_text AND trim(value, E' \t\r\n') = '') AS blanks,
       count(DISTINCT CASE WHEN value = '-0.0' AND NOT is_text THEN '0.0' ELSE value END) AS distinct_values,
       min(number) AS min_number, max(number) AS max_number, min(time) AS min_time, max(time) AS max_time
FROM typed GROUP BY table_name, column_name
