WITH pickups AS (
    SELECT pickup_location_id AS location_id, pickup_datetime AS moment, min(trip_id) AS next_trip_id
    FROM valid
    GROUP BY ALL
)
SELECT
    trip_id, dropoff_location_id, next_trip_id,
    date_diff('microsecond', dropoff_datetime, moment) / 1e6 AS wait_seconds
FROM valid_once
ASOF LEFT JOIN pickups ON location_id = dropoff_location_id AND moment >= dropoff_datetime
