WITH by_distance AS (
    SELECT
        trip_id, pickup_location_id, fare_amount, 'trip_distance' AS column_name,
        trip_distance AS observed,
        quantile_cont(trip_distance, [0.25, 0.75]) OVER (PARTITION BY pickup_location_id) AS q
    FROM valid
),
by_fare AS (
    SELECT
        trip_id, pickup_location_id, fare_amount, 'fare_amount', fare_amount,
        quantile_cont(fare_amount, [0.25, 0.75]) OVER (PARTITION BY pickup_location_id)
    FROM by_distance
    WHERE observed BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
)
SELECT
    trip_id, pickup_location_id, column_name, observed,
    q[1] - 1.5 * (q[2] - q[1]) AS lower_fence,
    q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
FROM (SELECT * FROM by_distance UNION ALL SELECT * FROM by_fare)
WHERE observed NOT BETWEEN lower_fence AND upper_fence
