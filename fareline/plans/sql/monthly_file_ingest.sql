SELECT
    file_month, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    fare_amount, pickup_location_id, dropoff_location_id, congestion_surcharge,
    coalesce(strftime(pickup_datetime, '%Y-%m') = file_month, false) AS in_file_month
FROM file_trips
