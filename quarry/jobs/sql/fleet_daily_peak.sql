-- Most trips of a fleet under way at once on each date, from one running count over the whole span.
WITH trips AS (
    SELECT 'yellow' AS fleet, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
    UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
    UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime FROM fhv_trips
), changes AS (
    SELECT fleet, pickup AS instant, 1 AS change FROM trips WHERE dropoff > pickup
    UNION ALL SELECT fleet, dropoff, -1 FROM trips WHERE dropoff > pickup
    UNION ALL SELECT fleet, unnest(generate_series(date_trunc('day', pickup), dropoff, INTERVAL 1 DAY)), 0
    FROM trips WHERE dropoff > pickup
), counts AS (
    SELECT fleet, instant, sum(sum(change)) OVER (PARTITION BY fleet ORDER BY instant) AS n FROM changes GROUP BY fleet, instant
)
SELECT fleet, CAST(instant AS DATE) AS trip_date, CAST(max(n) AS BIGINT) AS peak_trips,
       CAST(arg_max(instant, (n, -epoch_us(instant))) AS TIMESTAMP) AS peak_at
FROM counts GROUP BY fleet, trip_date HAVING max(n) > 0
