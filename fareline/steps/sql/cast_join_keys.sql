SELECT record_id, pickup_location_id, bad_id AS malformed FROM export_records
