SELECT
    day_of_week,
    franja_horaria,
    count(*) AS cantidad_viajes,
    avg(minutes) AS duracion_promedio_min,
    avg(fare_amount) AS tarifa_promedio_usd
FROM trusted
GROUP BY ALL
ORDER BY day_of_week, franja_horaria
