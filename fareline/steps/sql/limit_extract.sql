SELECT * FROM year_trips ORDER BY trip_id LIMIT 10000
