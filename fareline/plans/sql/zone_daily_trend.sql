WITH daily AS (
    SELECT
        locationid,
        day::DATE AS pickup_date,
        count(trip_id) AS trips,
        coalesce(sum(fare_amount), 0) AS revenue
    FROM (
        SELECT locationid, unnest(range(DATE '2022-01-01', DATE '2023-01-01', INTERVAL 1 DAY)) AS day
        FROM zones
    )
    LEFT JOIN valid ON pickup_location_id = locationid AND pickup_date = day
    GROUP BY locationid, day
)
SELECT
    *,
    avg(trips) OVER (by_day ROWS 6 PRECEDING) AS trips_7d_mean,
    lag(trips, 7) OVER by_day AS trips_week_before,
    sum(revenue) OVER by_day AS revenue_to_date
FROM daily
WINDOW by_day AS (PARTITION BY locationid ORDER BY pickup_date)
