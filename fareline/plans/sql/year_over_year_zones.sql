SELECT
    pickup_location_id,
    count(trip_id) AS prior_trips,
    count(file_month) AS current_trips,
    coalesce(sum(fare_amount) FILTER (file_month IS NULL), 0) AS prior_revenue,
    coalesce(sum(fare_amount) FILTER (trip_id IS NULL), 0) AS current_revenue,
    100 * (current_trips - prior_trips) / nullif(prior_trips, 0) AS trips_change_pct
FROM (
    SELECT * FROM all_trips WHERE strftime(pickup_datetime, '%Y-%m') = '2022-01'
    UNION ALL BY NAME SELECT * FROM file_trips WHERE strftime(pickup_datetime, '%Y-%m') = '2023-01'
)
WHERE pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
GROUP BY pickup_location_id
