-- Fares at two places of each zone and month's sorted fares.
WITH placed AS (
    SELECT PULocationID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month, fare_amount,
           row_number() OVER (PARTITION BY PULocationID, trip_month ORDER BY fare_amount NULLS LAST) AS place,
           count(fare_amount) OVER (PARTITION BY PULocationID, trip_month) AS fares
    FROM yellow_trips
)
SELECT PULocationID, trip_month, count(*) AS trips, max(fares) AS fares,
       max(fare_amount) FILTER (place = (fares + 1) // 2) AS median_fare,
       max(fare_amount) FILTER (place = (9 * fares + 9) // 10) AS p90_fare
FROM placed
GROUP BY ALL
