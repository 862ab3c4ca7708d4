SELECT trip_id, trip_distance, hours AS trip_duration_hr, trip_distance / nullif(hours, 0) AS speed_mph
FROM raw
