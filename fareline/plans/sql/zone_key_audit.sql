WITH usage AS (
    SELECT location_id, sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs
    FROM (
        SELECT pickup_location_id AS location_id, 1 AS pickup, 0 AS dropoff FROM trips
        UNION ALL SELECT dropoff_location_id, 0, 1 FROM trips
        UNION ALL SELECT locationid, 0, 0 FROM zones
    )
    GROUP BY ALL
)
SELECT
    usage.*,
    CASE
        WHEN location_id IS NULL THEN 'missing'
        WHEN locationid IS NULL THEN 'unlisted'
        WHEN zone IS NULL OR borough IS NULL THEN 'unnamed'
        WHEN pickups = 0 AND dropoffs = 0 THEN 'unused'
        ELSE 'ok'
    END AS status,
    (SELECT nullif(count(*), 0) FROM zones o WHERE o.zone = z.zone AND o.borough = z.borough)
        AS ids_with_name
FROM usage LEFT JOIN zones z ON locationid = location_id
