SELECT DISTINCT
    change_id,
    trip_id,
    t.fare_amount AS old_fare,
    if(isnan(c.fare_amount), NULL, c.fare_amount) AS new_fare,
    date_diff('microsecond', loaded_at, changed_at) / 3.6e9 AS hours_after_load
FROM trip_corrections c JOIN (SELECT DISTINCT * FROM all_trips) t USING (trip_id)
WHERE change_type = 'upsert' AND changed_at BETWEEN loaded_at AND loaded_at + INTERVAL 30 DAYS
