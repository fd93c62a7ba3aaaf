-- One row per hashed trip id over ten trip attributes, with the payment label.
WITH u AS (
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
UNION ALL
SELECT CAST(VendorID AS BIGINT) AS vendor_id,
       CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id,
       CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       CAST(1 AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
       CAST(extra AS DECIMAL(38,9)) AS extra,
       CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
       CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
       CAST(payment_type AS BIGINT) AS payment_type
FROM yellow_trips
), keyed AS (
    SELECT md5(concat_ws('-',
               coalesce(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(dropoff_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(passenger_count AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(trip_distance AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(fare_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(total_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
               coalesce(CAST(payment_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_id,
           *
    FROM u
), one AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY rate_code_id NULLS LAST,
                                 store_and_fwd_flag NULLS LAST, trip_type NULLS LAST,
                                 extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST,
                                 tolls_amount NULLS LAST, ehail_fee NULLS LAST,
                                 improvement_surcharge NULLS LAST) AS rn
    FROM keyed
)
SELECT trip_id, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       payment_type AS payment_type_id,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                         WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_type
FROM one
WHERE rn = 1
