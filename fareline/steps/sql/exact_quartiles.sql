SELECT
    column_name,
    count(*) AS trips,
    quantile_cont(observed, 0.25) AS q1,
    quantile_cont(observed, 0.75) AS q3
FROM (UNPIVOT valid ON trip_distance, fare_amount INTO NAME column_name VALUE observed)
GROUP BY ALL
