SELECT
    trip_id, pickup_datetime, trip_distance, fare_amount, borough, zone, hour, day_of_week,
    minutes AS trip_duration, hours AS trip_duration_hr, franja_horaria
FROM trusted LEFT JOIN zones ON locationid = pickup_location_id
