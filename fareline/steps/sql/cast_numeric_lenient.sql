SELECT record_id, trip_distance, fare_amount FROM export_values
