SELECT
    trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
    pickup_location_id
FROM raw
ORDER BY trip_id
LIMIT 10000
