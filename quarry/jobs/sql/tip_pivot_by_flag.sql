-- Yellow tips per pickup zone, one column per store-and-forward flag.
SELECT PULocationID,
       sum(CASE WHEN store_and_fwd_flag = 'Y' THEN tip_amount ELSE 0 END) AS "Y",
       sum(CASE WHEN store_and_fwd_flag = 'N' THEN tip_amount ELSE 0 END) AS "N"
FROM yellow_trips
GROUP BY 1
