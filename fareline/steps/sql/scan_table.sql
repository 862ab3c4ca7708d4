SELECT * FROM all_trips
