SELECT
    trip_id,
    pickup_location_id,
    count(*) OVER last_hour AS trips_last_hour,
    avg(fare_amount) OVER last_hour AS mean_fare_last_hour
FROM valid_once
WHERE pickup_location_id IS NOT NULL
WINDOW last_hour AS (
    PARTITION BY pickup_location_id ORDER BY pickup_datetime
    RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
