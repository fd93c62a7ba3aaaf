-- The zone lookup with renamed columns.
SELECT locationid AS location_id, borough, zone, service_zone FROM taxi_zones
