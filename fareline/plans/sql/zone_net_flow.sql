SELECT
    location_id,
    hour,
    count(*) FILTER (flow < 0) AS pickups,
    count(*) FILTER (flow > 0) AS dropoffs,
    sum(flow)::BIGINT AS net_inflow,
    (sum(sum(flow)) OVER (PARTITION BY location_id ORDER BY hour))::BIGINT AS running_net
FROM (
    SELECT pickup_location_id AS location_id, hour, -1 AS flow FROM valid
    UNION ALL SELECT dropoff_location_id, hour(dropoff_datetime)::INTEGER, 1 FROM valid
)
WHERE location_id IS NOT NULL
GROUP BY location_id, hour
