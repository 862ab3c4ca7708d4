WITH settings AS (
    SELECT
        setting,
        multiplier::DOUBLE AS k,
        q1 - k * (q3 - q1) AS distance_lower,
        q3 + k * (q3 - q1) AS distance_upper
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS setting, unnest([1, 1.5, 2, 3]) AS multiplier FROM distance_fence)
),
survivors AS (
    SELECT
        *,
        quantile_cont(fare_amount, 0.25) OVER (PARTITION BY setting) AS q1,
        quantile_cont(fare_amount, 0.75) OVER (PARTITION BY setting) AS q3,
        q3 + k * (q3 - q1) AS fare_upper,
        fare_amount BETWEEN q1 - k * (q3 - q1) AND fare_upper AS kept
    FROM settings LEFT JOIN valid ON trip_distance BETWEEN distance_lower AND distance_upper
)
SELECT
    setting, k AS multiplier, distance_upper, fare_upper,
    count(*) FILTER (kept) AS rows_kept,
    coalesce(sum(fare_amount) FILTER (kept), 0) AS revenue_kept
FROM survivors
GROUP BY ALL
