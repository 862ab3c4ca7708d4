WITH within_days AS (
    SELECT
        day::DATE AS service_date,
        greatest(pickup_datetime, day) AS starts,
        least(dropoff_datetime, day + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT
            *,
            unnest(range(pickup_date, least(dropoff_datetime, '2023-01-01'), INTERVAL 1 DAY)) AS day
        FROM valid_once
    )
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY service_date ORDER BY moment) AS under_way
    FROM (SELECT *, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM within_days)
)
SELECT
    service_date,
    max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at,
    sum(date_diff('microsecond', starts, ends)) FILTER (step = 1) / 3.6e9 AS occupied_hours
FROM levels
GROUP BY ALL
