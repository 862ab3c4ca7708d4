SELECT
    trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
    pickup_location_id
FROM valid
