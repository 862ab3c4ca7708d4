SELECT * FROM year_trips WHERE pickup_datetime < dropoff_datetime
