SELECT source_row.* FROM inliers
