SELECT
    record_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
    pickup_location_id,
    pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL AS complete
FROM export_values
