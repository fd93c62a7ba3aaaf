-- Yellow trips as five-field ride events; pickup in epoch milliseconds.
SELECT CAST(PULocationID AS BIGINT) AS PULocationID,
       CAST(DOLocationID AS BIGINT) AS DOLocationID,
       trip_distance,
       total_amount,
       epoch_ms(tpep_pickup_datetime) AS tpep_pickup_datetime
FROM yellow_trips
