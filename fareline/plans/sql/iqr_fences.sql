SELECT 'trip_distance' AS column_name, *, (SELECT count(*) FROM distance_inliers) AS rows_kept
FROM distance_fence
UNION ALL
SELECT 'fare_amount', *, (SELECT count(*) FROM inliers) FROM fare_fence
