SELECT record_id, pickup_datetime, dropoff_datetime FROM export_values
