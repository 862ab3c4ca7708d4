SELECT
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    pickup_location_id,
    count(*) FILTER (side = 'before') AS trips_before,
    count(*) FILTER (side = 'after') AS trips_after,
    coalesce(sum(fare_amount) FILTER (side = 'before'), 0) AS revenue_before,
    coalesce(sum(fare_amount) FILTER (side = 'after'), 0) AS revenue_after
FROM (
    SELECT DISTINCT 'before' AS side, * FROM all_trips
    UNION ALL BY NAME SELECT 'after' AS side, * FROM corrected_trips
)
WHERE year(pickup_datetime) = 2022
    AND pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
GROUP BY ALL
