SELECT
    pickup_location_id,
    dropoff_location_id,
    franja_horaria,
    count(*) AS trips,
    median(minutes) AS median_minutes,
    quantile_cont(minutes, 0.9) AS p90_minutes,
    median(minutes) / min(all_day) AS slowdown
FROM (
    SELECT *, median(minutes) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS all_day
    FROM valid
    WHERE minutes > 1 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
)
GROUP BY ALL
