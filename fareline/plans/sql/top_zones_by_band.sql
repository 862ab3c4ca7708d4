SELECT
    franja_horaria,
    (row_number() OVER (
        PARTITION BY franja_horaria
        ORDER BY round(avg(fare_amount / trip_distance), 6) DESC, zone, borough
    ))::INTEGER AS place,
    zone,
    borough,
    count(*) AS cantidad_viajes,
    avg(fare_amount / trip_distance) AS ingreso_promedio_milla
FROM kpi_trips
GROUP BY franja_horaria, zone, borough
QUALIFY place <= 10
