WITH merged AS (
    SELECT * FROM corrected_trips
    QUALIFY trip_id = min(trip_id) OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, trip_distance, fare_amount
    )
),
netted AS (
    SELECT * FROM merged
    QUALIFY (min(fare_amount) OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, trip_distance,
            abs(fare_amount)
    ) < 0) IS NOT TRUE
),
sound AS (
    SELECT * FROM netted
    WHERE year(pickup_datetime) = 2022 AND pickup_datetime < dropoff_datetime
        AND trip_distance > 0 AND fare_amount > 0
),
by_distance AS (
    SELECT sound.* FROM sound JOIN (SELECT quantile_cont(trip_distance, [0.25, 0.75]) AS q FROM sound)
    ON trip_distance BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
by_fare AS (
    SELECT by_distance.*
    FROM by_distance JOIN (SELECT quantile_cont(fare_amount, [0.25, 0.75]) AS q FROM by_distance)
    ON fare_amount BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
),
staged AS (
    SELECT 1 AS step, trip_id, pickup_datetime, fare_amount FROM all_trips
    UNION ALL SELECT DISTINCT 2, trip_id, pickup_datetime, fare_amount FROM all_trips
    UNION ALL SELECT 3, trip_id, pickup_datetime, fare_amount FROM corrected_trips
    UNION ALL SELECT 4, trip_id, pickup_datetime, fare_amount FROM merged
    UNION ALL SELECT 5, trip_id, pickup_datetime, fare_amount FROM netted
    UNION ALL SELECT 6, trip_id, pickup_datetime, fare_amount FROM by_fare
    WHERE trip_distance < 100 AND fare_amount < 500
),
cells AS (
    SELECT (range // 12 + 1)::INTEGER AS step, make_date(2022, range % 12 + 1, 1) AS pickup_month
    FROM range(72)
)
SELECT
    cells.step, ['delivered', 'unique', 'corrected', 'merged', 'netted', 'trusted'][cells.step] AS stage,
    pickup_month, count(trip_id) AS trips, coalesce(sum(fare_amount), 0) AS revenue
FROM cells
    LEFT JOIN staged ON staged.step = cells.step AND date_trunc('month', pickup_datetime) = pickup_month
GROUP BY cells.step, pickup_month
