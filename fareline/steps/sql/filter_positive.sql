SELECT * FROM year_trips WHERE trip_distance > 0 AND fare_amount > 0
