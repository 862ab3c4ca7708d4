SELECT column_name, dtype, (SELECT count(*) FROM inliers) - present AS null_count
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM (SELECT source_row.* FROM inliers))
    ON COLUMNS(*) INTO NAME column_name VALUE present
)
JOIN column_types USING (column_name)
