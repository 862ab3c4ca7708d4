SELECT
    pickup_date,
    count(*) FILTER (on_time) AS on_time_trips,
    coalesce(sum(fare_amount) FILTER (on_time), 0) AS on_time_revenue,
    count(*) FILTER (NOT on_time) AS late_trips,
    coalesce(sum(fare_amount) FILTER (NOT on_time), 0) AS late_revenue
FROM (SELECT *, loaded_at < pickup_date + INTERVAL 72 HOURS AS on_time FROM valid_once)
GROUP BY ALL
