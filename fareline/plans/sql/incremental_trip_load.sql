SELECT
    pickup_date,
    count(*) AS trips,
    sum(fare_amount) AS revenue,
    count(*) FILTER (date_trunc('month', loaded_at) > pickup_month) AS late_trips,
    max(loaded_at) AS last_loaded_at
FROM valid_once
GROUP BY ALL
