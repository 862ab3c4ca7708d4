SELECT trip_id, pickup_location_id, zones.* FROM raw LEFT JOIN zones ON locationid = pickup_location_id
