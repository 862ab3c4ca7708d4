SELECT
    trip_id, pickup_datetime, dropoff_datetime,
    coalesce(passenger_count, if(failed_rule IS NULL, 1, NULL)) AS passenger_count,
    trip_distance, fare_amount, pickup_location_id, failed_rule, zone, borough,
    if(failed_rule IS NULL, minutes, NULL) AS trip_duration
FROM tagged LEFT JOIN zones ON locationid = if(failed_rule IS NULL, pickup_location_id, NULL)
