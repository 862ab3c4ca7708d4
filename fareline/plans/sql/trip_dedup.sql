SELECT
    trip_id, pickup_datetime, fare_amount, tip_amount, loaded_at,
    count(*) OVER same_trip AS copies,
    count(DISTINCT trip_id) OVER same_trip AS distinct_ids
FROM all_trips
WINDOW same_trip AS (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
        dropoff_location_id, trip_distance, fare_amount
)
QUALIFY row_number() OVER (same_trip ORDER BY loaded_at, trip_id) = 1
