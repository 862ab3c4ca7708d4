SELECT trip_id, pickup_datetime, hour FROM raw
