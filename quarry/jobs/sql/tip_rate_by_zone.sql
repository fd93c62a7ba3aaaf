-- Tips over fares per yellow pickup zone, 0 when undefined.
SELECT PULocationID, tips, fares, coalesce(tips / nullif(fares, 0), 0.0) AS tip_rate
FROM (SELECT PULocationID, sum(tip_amount) AS tips, sum(fare_amount) AS fares
      FROM yellow_trips GROUP BY 1)
