SELECT
    CASE grouping(borough, zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END AS grain,
    borough,
    zone,
    count(*) AS cantidad_viajes,
    avg(fare_amount / trip_distance) AS ingreso_promedio_milla,
    avg(fare_amount / minutes) AS ingreso_promedio_minuto,
    avg(trip_distance / hours) AS velocidad_promedio_mph,
    sum(fare_amount) / sum(trip_distance) AS pooled_fare_per_mile,
    sum(trip_distance) / sum(hours) AS pooled_mph
FROM kpi_trips
GROUP BY ROLLUP (borough, zone)
HAVING count(*) > 0
