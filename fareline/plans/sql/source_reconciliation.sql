SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    count(trip_id) AS warehouse_rows,
    count(file_month) AS file_rows,
    max(fare_amount) FILTER (file_month IS NULL) AS warehouse_fare,
    max(fare_amount) FILTER (trip_id IS NULL) AS file_fare,
    CASE
        WHEN file_rows = 0 THEN 'only_warehouse'
        WHEN warehouse_rows = 0 THEN 'only_file'
        WHEN warehouse_rows <> file_rows THEN 'count_differs'
        WHEN warehouse_fare IS DISTINCT FROM file_fare THEN 'fare_differs'
    END AS status
FROM (SELECT * FROM all_trips UNION ALL BY NAME SELECT * FROM file_trips)
WHERE strftime(pickup_datetime, '%Y-%m') = '2022-12'
GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
HAVING status IS NOT NULL
