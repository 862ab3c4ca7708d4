WITH flagged AS (
    SELECT
        *,
        strftime(pickup_datetime, '%Y-%m') = file_month AS is_raw,
        is_raw AND pickup_datetime < dropoff_datetime AND trip_distance > 0 AND fare_amount > 0
            AS is_valid
    FROM file_trips
),
by_distance AS (
    SELECT
        *,
        quantile_cont(trip_distance, [0.25, 0.75]) FILTER (is_valid) OVER (PARTITION BY file_month) AS d,
        d[2] + 1.5 * (d[2] - d[1]) AS distance_upper,
        is_valid AND trip_distance BETWEEN d[1] - 1.5 * (d[2] - d[1]) AND distance_upper AS survives
    FROM flagged
),
by_fare AS (
    SELECT
        *,
        quantile_cont(fare_amount, [0.25, 0.75]) FILTER (survives) OVER (PARTITION BY file_month) AS f,
        f[2] + 1.5 * (f[2] - f[1]) AS fare_upper,
        survives AND fare_amount BETWEEN f[1] - 1.5 * (f[2] - f[1]) AND fare_upper
        AND trip_distance < 100 AND fare_amount < 500 AS is_trusted
    FROM by_distance
)
SELECT
    file_month,
    count(*) AS file_rows,
    count(*) FILTER (is_raw) AS raw_trips,
    count(*) FILTER (is_trusted) AS trusted_trips,
    coalesce(sum(fare_amount) FILTER (is_raw), 0) AS gross_revenue,
    coalesce(sum(fare_amount) FILTER (is_trusted), 0) AS net_revenue,
    distance_upper,
    fare_upper
FROM by_fare
GROUP BY ALL
