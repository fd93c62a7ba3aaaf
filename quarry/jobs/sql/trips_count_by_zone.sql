-- Yellow trips per pickup zone, largest first.
SELECT PULocationID, count(*) AS count
FROM yellow_trips
GROUP BY 1
ORDER BY count DESC
