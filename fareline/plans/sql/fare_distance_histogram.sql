SELECT
    least(floor(trip_distance), 100)::INTEGER AS miles_from,
    least(5 * floor(fare_amount / 5), 500)::INTEGER AS fare_from,
    count(*) AS valid_trips,
    count(*) FILTER (trip_id IN (SELECT trip_id FROM trusted)) AS trusted_trips
FROM valid
GROUP BY ALL
