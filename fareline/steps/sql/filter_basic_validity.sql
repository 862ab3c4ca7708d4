SELECT source_row.* FROM valid
