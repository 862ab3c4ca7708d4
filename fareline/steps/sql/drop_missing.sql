SELECT * FROM year_trips WHERE COLUMNS('datetime|trip_distance|fare_amount') IS NOT NULL
