-- Trips and mean duration, distance and fare per route between two zones.
WITH trips AS (
    SELECT PULocationID, DOLocationID, trip_distance, fare_amount,
           epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS took FROM yellow_trips
    UNION ALL
    SELECT PULocationID, DOLocationID, trip_distance, fare_amount,
           epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) FROM green_trips
)
SELECT PULocationID, DOLocationID, any_value(f.zone) AS from_zone, any_value(t.zone) AS to_zone, count(*) AS trips,
       avg(took / 60e6) AS avg_minutes, avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare
FROM trips LEFT JOIN taxi_zones f ON f.locationid = PULocationID LEFT JOIN taxi_zones t ON t.locationid = DOLocationID
WHERE took > 0
GROUP BY PULocationID, DOLocationID
