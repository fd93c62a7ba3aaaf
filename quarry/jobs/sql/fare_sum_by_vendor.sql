-- Total fare per yellow vendor, largest first.
SELECT VendorID, sum(fare_amount) AS total
FROM yellow_trips
GROUP BY 1
ORDER BY total DESC NULLS LAST
