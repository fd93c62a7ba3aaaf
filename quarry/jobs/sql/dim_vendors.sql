-- Distinct vendor ids of both fleets with their names.
WITH v AS (
    SELECT DISTINCT CAST(VendorID AS BIGINT) AS vendor_id FROM green_trips
    UNION
    SELECT DISTINCT CAST(VendorID AS BIGINT) FROM yellow_trips
)
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC'
                      WHEN 2 THEN 'VeriFone Inc.' ELSE 'Unknown' END AS vendor_name
FROM v
