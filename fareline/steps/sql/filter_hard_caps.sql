SELECT * FROM year_trips WHERE trip_distance < 100 AND fare_amount < 500
