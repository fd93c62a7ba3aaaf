-- Green trips in the common 19-column layout.
SELECT CAST(VendorID AS BIGINT) AS vendor_id,
       CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       CAST(trip_type AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
       CAST(extra AS DECIMAL(38,9)) AS extra,
       CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
       CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
       CAST(payment_type AS BIGINT) AS payment_type
FROM green_trips
