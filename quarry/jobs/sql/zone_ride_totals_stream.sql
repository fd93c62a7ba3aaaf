-- Ride count, amount and first / last pickup per pickup zone over all ride events.
SELECT CAST(PULocationID AS BIGINT) AS PULocationID,
       count(*) AS rides,
       sum(total_amount) AS total_amount,
       min(epoch_ms(tpep_pickup_datetime)) AS first_pickup_ms,
       max(epoch_ms(tpep_pickup_datetime)) AS last_pickup_ms
FROM yellow_trips
GROUP BY 1
