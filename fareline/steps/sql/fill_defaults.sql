SELECT * REPLACE (coalesce(passenger_count, 1) AS passenger_count) FROM year_trips
