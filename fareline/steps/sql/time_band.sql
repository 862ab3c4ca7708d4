SELECT trip_id, hour, franja_horaria FROM raw
