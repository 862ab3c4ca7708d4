SELECT trip_id, fare_amount, minutes AS trip_duration, fare_amount / nullif(minutes, 0) AS fare_per_min
FROM raw
