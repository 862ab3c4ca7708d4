WITH medians AS (
    SELECT
        trip_id,
        fare_amount,
        (
            SELECT median(trip_distance) FROM valid
            WHERE pickup_location_id = raw.pickup_location_id
                AND dropoff_location_id = raw.dropoff_location_id
        ) AS of_route,
        (SELECT median(trip_distance) FROM valid WHERE pickup_location_id = raw.pickup_location_id)
            AS of_zone,
        (SELECT median(trip_distance) FROM valid) AS of_all
    FROM raw
    WHERE pickup_datetime < dropoff_datetime AND fare_amount > 0 AND coalesce(trip_distance, 0) <= 0
)
SELECT
    trip_id,
    fare_amount,
    coalesce(of_route, of_zone, of_all) AS imputed_distance,
    CASE WHEN of_route > 0 THEN 'route' WHEN of_zone > 0 THEN 'zone' WHEN of_all > 0 THEN 'all' END
        AS basis
FROM medians
