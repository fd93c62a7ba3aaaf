-- Trips per fleet, ISO weekday (Monday 1) and hour of pickup.
WITH trips AS (
    SELECT 'yellow' AS fleet, tpep_pickup_datetime AS p FROM yellow_trips
    UNION ALL SELECT 'green', lpep_pickup_datetime FROM green_trips
    UNION ALL SELECT 'fhv', pickup_datetime FROM fhv_trips
)
SELECT fleet, CAST(isodow(p) AS INTEGER) AS weekday, CAST(hour(p) AS INTEGER) AS hour, count(*) AS trips
FROM trips
GROUP BY 1, 2, 3
