SELECT * FROM year_trips
