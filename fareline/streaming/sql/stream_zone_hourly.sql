SELECT
    date_trunc('hour', pickup_datetime) AS window_start,
    pickup_location_id,
    count(*) AS trips,
    sum(fare_amount) AS revenue
FROM valid_once
GROUP BY ALL
