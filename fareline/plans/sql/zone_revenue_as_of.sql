WITH effective AS (
    SELECT * FROM revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY locationid, effective_at)
)
SELECT
    if(revision_id IS NULL, z.zone, r.zone) AS zone,
    if(revision_id IS NULL, z.borough, r.borough) AS borough,
    count(*) AS trips,
    sum(fare_amount) AS revenue,
    count(revision_id) AS revised_trips
FROM valid
ASOF LEFT JOIN effective r ON r.locationid = pickup_location_id AND effective_at <= pickup_datetime
LEFT JOIN zones z ON z.locationid = pickup_location_id
GROUP BY 1, 2
