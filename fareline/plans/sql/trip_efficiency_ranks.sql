SELECT
    trip_id,
    pickup_location_id,
    fare_amount / trip_distance AS fare_per_mile,
    fare_amount / minutes AS fare_per_min,
    trip_distance / hours AS speed_mph,
    rank() OVER (ORDER BY fare_per_mile DESC)
        + (count(*) OVER (PARTITION BY fare_per_mile) - 1) / 2 AS city_rank,
    rank() OVER (PARTITION BY pickup_location_id ORDER BY fare_per_mile DESC)
        + (count(*) OVER (PARTITION BY pickup_location_id, fare_per_mile) - 1) / 2 AS zone_rank
FROM trusted
WHERE minutes > 1
