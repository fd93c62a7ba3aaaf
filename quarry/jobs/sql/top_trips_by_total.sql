-- The ten yellow trips with the largest total amount.
SELECT *
FROM yellow_trips
ORDER BY total_amount DESC NULLS LAST
LIMIT 10
