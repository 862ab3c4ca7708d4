SELECT trip_id, pickup_datetime, dropoff_datetime, minutes AS trip_duration, hours AS trip_duration_hr
FROM raw
