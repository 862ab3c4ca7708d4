UNPIVOT (SELECT count(COLUMNS(*)) FROM year_trips WHERE pickup_datetime < dropoff_datetime)
ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
