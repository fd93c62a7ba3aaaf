-- Daily trips per derived dispatch base id of licensee HV0003.
WITH n AS (
    SELECT CASE WHEN regexp_full_match(trim(substr(dispatching_base_num, 2, 10)), '[+-]?[0-9]+')
                THEN CAST(trim(substr(dispatching_base_num, 2, 10)) AS BIGINT) END AS n,
           CAST(pickup_datetime AS DATE) AS pickup_date
    FROM fhv_trips
    WHERE hvfhs_license_num = 'HV0003'
)
SELECT CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END
           || lpad(lower(hex(n)), 3, '0') AS base_id,
       pickup_date,
       count(*) AS trips
FROM n
GROUP BY 1, 2
