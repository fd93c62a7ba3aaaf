-- Revenue per pickup zone, pickup month and service type over both fleets.
WITH trips AS (
    SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           passenger_count, trip_distance, 'green' AS service_type
    FROM green_trips
    UNION ALL
    SELECT PULocationID, tpep_pickup_datetime, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           passenger_count, trip_distance, 'yellow'
    FROM yellow_trips
)
SELECT PULocationID AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM trips
GROUP BY 1, 2, 3
