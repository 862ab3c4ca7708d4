SELECT
    grouping(borough, day_of_week, franja_horaria)::INTEGER AS rolled_up,
    borough,
    day_of_week,
    franja_horaria,
    count(*) AS cantidad_viajes,
    avg(minutes) AS duracion_promedio_min,
    avg(fare_amount) AS tarifa_promedio_usd
FROM trusted LEFT JOIN zones ON locationid = pickup_location_id
GROUP BY CUBE (borough, day_of_week, franja_horaria)
HAVING count(*) > 0
