SELECT
    trip_id, pickup_datetime, dropoff_datetime, coalesce(passenger_count, 1) AS passenger_count,
    trip_distance, fare_amount, pickup_location_id, zones.*
FROM trusted LEFT JOIN zones ON locationid = pickup_location_id
