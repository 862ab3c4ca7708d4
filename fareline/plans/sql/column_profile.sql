WITH counts AS (
    SELECT 'raw' AS stage, count(*) AS all_rows, count(COLUMNS(*)) FROM year_trips
    UNION ALL
    SELECT 'chronological', count(*), count(COLUMNS(*)) FROM year_trips
    WHERE pickup_datetime < dropoff_datetime
    UNION ALL
    SELECT 'inliers', count(*), count(COLUMNS(*)) FROM (SELECT source_row.* FROM inliers)
)
SELECT stage, column_name, dtype, non_null_count, all_rows - non_null_count AS null_count
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, all_rows)) INTO NAME column_name VALUE non_null_count
)
JOIN column_types USING (column_name)
