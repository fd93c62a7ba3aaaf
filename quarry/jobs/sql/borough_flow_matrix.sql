-- Monthly trips between pickup and dropoff boroughs over green, yellow and for-hire trips.
WITH trips AS (
    SELECT lpep_pickup_datetime AS pickup_datetime, PULocationID, DOLocationID FROM green_trips
    UNION ALL
    SELECT tpep_pickup_datetime, PULocationID, DOLocationID FROM yellow_trips
    UNION ALL
    SELECT pickup_datetime, PULocationID, DOLocationID FROM fhv_trips
)
SELECT CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS trip_month,
       a.borough AS from_borough,
       b.borough AS to_borough,
       count(*) AS trips
FROM trips t
LEFT JOIN taxi_zones a ON t.PULocationID = a.locationid
LEFT JOIN taxi_zones b ON t.DOLocationID = b.locationid
GROUP BY 1, 2, 3
