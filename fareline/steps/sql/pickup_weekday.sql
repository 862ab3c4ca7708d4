SELECT trip_id, pickup_datetime, day_of_week FROM raw
