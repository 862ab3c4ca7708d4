SELECT record_id, pickup_datetime, dropoff_datetime, bad_time AS malformed FROM export_records
