-- For-hire trips picked up in [2024-03-01, 2024-04-01).
SELECT *
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2024-03-01' AND pickup_datetime < TIMESTAMP '2024-04-01'
