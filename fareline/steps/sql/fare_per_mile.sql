SELECT trip_id, fare_amount, trip_distance, fare_amount / nullif(trip_distance, 0) AS fare_per_mile
FROM raw
