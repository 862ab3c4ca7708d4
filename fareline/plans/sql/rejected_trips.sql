SELECT trip_id, failed_rule, pickup_datetime, dropoff_datetime, trip_distance, fare_amount
FROM tagged
WHERE failed_rule IS NOT NULL
