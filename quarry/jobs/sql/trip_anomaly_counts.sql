-- Per fleet, raw trips with each kind of defect.

    SELECT 'yellow' AS fleet,
           count(*) AS rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS repeated_rows,
           count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
           count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01'
                               OR tpep_pickup_datetime >= TIMESTAMP '2024-07-01') AS outside_span,
           count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
           count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
           count(*) FILTER (WHERE fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
                              AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
                              AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL
                              AND abs(total_amount - (0.0 + fare_amount + extra + mta_tax + tip_amount
                                      + tolls_amount + improvement_surcharge
                                      + coalesce(congestion_surcharge, 0.0))) > 0.005) AS total_mismatch,
           count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT BETWEEN 0 AND 6) AS unknown_payment
    FROM yellow_trips
UNION ALL
    SELECT 'green' AS fleet,
           count(*) AS rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM green_trips)) AS repeated_rows,
           count(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS dropoff_before_pickup,
           count(*) FILTER (WHERE lpep_pickup_datetime < TIMESTAMP '2024-01-01'
                               OR lpep_pickup_datetime >= TIMESTAMP '2024-07-01') AS outside_span,
           count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
           count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
           count(*) FILTER (WHERE fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
                              AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
                              AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL
                              AND abs(total_amount - (0.0 + fare_amount + extra + mta_tax + tip_amount
                                      + tolls_amount + improvement_surcharge
                                      + coalesce(congestion_surcharge, 0.0) + coalesce(ehail_fee, 0.0))) > 0.005) AS total_mismatch,
           count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT BETWEEN 0 AND 6) AS unknown_payment
    FROM green_trips
