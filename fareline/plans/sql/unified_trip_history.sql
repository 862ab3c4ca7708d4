SELECT
    origin, date_trunc('month', pickup_datetime)::DATE AS pickup_month, trip_id, pickup_datetime,
    dropoff_datetime, passenger_count, trip_distance, fare_amount, pickup_location_id,
    congestion_surcharge
FROM (
    SELECT 'file' AS origin, * FROM file_trips
    WHERE strftime(pickup_datetime, '%Y-%m') = file_month
    UNION ALL BY NAME
    SELECT 'warehouse' AS origin, * FROM all_trips
    WHERE pickup_datetime IS NOT NULL
        AND strftime(pickup_datetime, '%Y-%m') NOT IN (SELECT file_month FROM file_trips)
)
