SELECT
    trip_id, pickup_datetime, dropoff_datetime, coalesce(passenger_count, 1) AS passenger_count,
    trip_distance, fare_amount, pickup_location_id,
    raw.passenger_count IS NULL AS passenger_count_filled
FROM raw
WHERE dropoff_datetime IS NOT NULL AND trip_distance < 100 AND fare_amount < 500
