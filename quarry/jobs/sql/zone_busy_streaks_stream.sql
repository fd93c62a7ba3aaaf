-- Runs of pickups in one zone with at most five minutes between neighbours.
WITH rides AS (
    SELECT CAST(PULocationID AS BIGINT) AS PULocationID, epoch_ms(tpep_pickup_datetime) AS pickup_ms
    FROM yellow_trips
), steps AS (
    SELECT *, pickup_ms - lag(pickup_ms) OVER (PARTITION BY PULocationID ORDER BY pickup_ms) > 300000 AS pause
    FROM rides
), streaks AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY PULocationID ORDER BY pickup_ms) AS streak
    FROM steps
)
SELECT PULocationID, min(pickup_ms) AS first_pickup_ms, max(pickup_ms) AS last_pickup_ms, count(*) AS rides
FROM streaks
GROUP BY PULocationID, streak
