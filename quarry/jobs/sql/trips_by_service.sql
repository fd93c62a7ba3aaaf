-- Trips per service type over both fleets.
SELECT 'green' AS service_type, count(*) AS trip_count FROM green_trips HAVING count(*) > 0
UNION ALL
SELECT 'yellow', count(*) FROM yellow_trips HAVING count(*) > 0
