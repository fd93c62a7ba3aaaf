-- Pickups per zone and hour over all fleets, with last week's value and the past week's mean.
WITH trips AS (
    SELECT PULocationID, tpep_pickup_datetime AS pickup FROM yellow_trips
    UNION ALL SELECT PULocationID, lpep_pickup_datetime FROM green_trips
    UNION ALL SELECT PULocationID, pickup_datetime FROM fhv_trips
), counts AS (
    SELECT PULocationID, CAST(date_trunc('hour', pickup) AS TIMESTAMP) AS hour_start, count(*) AS n FROM trips GROUP BY ALL
), grid AS (
    SELECT locationid, h AS hour_start, coalesce(n, 0) AS pickups
    FROM taxi_zones
    CROSS JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) hours(h)
    LEFT JOIN counts ON PULocationID = locationid AND counts.hour_start = h
)
SELECT *, lag(pickups, 168) OVER w AS pickups_week_ago,
       CASE WHEN hour_start >= TIMESTAMP '2024-01-08'
            THEN avg(pickups) OVER (PARTITION BY locationid ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
       END AS avg_past_week
FROM grid
WINDOW w AS (PARTITION BY locationid ORDER BY hour_start)
