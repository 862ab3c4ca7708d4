SELECT
    stage,
    (row_number() OVER (PARTITION BY stage ORDER BY trip_id))::INTEGER AS row_no,
    trip_id, pickup_datetime, dropoff_datetime, trip_distance, fare_amount
FROM (
    SELECT 'raw' AS stage, * FROM tagged
    UNION ALL SELECT coalesce(failed_rule, 'trusted'), * FROM tagged
)
WHERE stage IN ('raw', 'time_order', 'not_positive', 'trusted')
QUALIFY row_no <= if(stage = 'raw', 10, 5)
