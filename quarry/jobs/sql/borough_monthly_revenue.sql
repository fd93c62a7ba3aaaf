-- Trips, fares and totals per pickup borough, pickup month and service type.
WITH trips AS (
    SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, fare_amount, total_amount,
           'green' AS service_type
    FROM green_trips
    UNION ALL
    SELECT PULocationID, tpep_pickup_datetime, fare_amount, total_amount, 'yellow'
    FROM yellow_trips
)
SELECT z.borough,
       CAST(date_trunc('month', t.pickup_datetime) AS TIMESTAMP) AS revenue_month,
       t.service_type,
       count(*) AS trips,
       sum(t.fare_amount) AS fare,
       sum(t.total_amount) AS total
FROM trips t
LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid
GROUP BY 1, 2, 3
