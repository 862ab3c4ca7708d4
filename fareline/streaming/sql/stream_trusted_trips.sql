SELECT
    file_month, pickup_datetime, dropoff_datetime, coalesce(passenger_count, 1) AS passenger_count,
    trip_distance, fare_amount, pickup_location_id, zone, borough
FROM file_trips
JOIN distance_fence d ON trip_distance BETWEEN d.lower_fence AND d.upper_fence
JOIN fare_fence f ON fare_amount BETWEEN f.lower_fence AND f.upper_fence
LEFT JOIN zones ON locationid = pickup_location_id
WHERE pickup_datetime < dropoff_datetime
    AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 500
