SELECT
    trip_id,
    minutes,
    3600 * trip_distance / seconds AS speed_mph,
    fare_amount / trip_distance AS fare_per_mile,
    3600 * trip_distance > 80 * seconds AS too_fast,
    seconds > 10800 AS too_long,
    fare_amount > 100 * trip_distance AS too_dear
FROM trusted
WHERE too_fast OR too_long OR too_dear
