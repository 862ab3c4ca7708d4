SELECT source_row.* FROM distance_inliers
