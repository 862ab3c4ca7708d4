SELECT zone, borough, ingreso_promedio_milla, cantidad_viajes
FROM zone_ranks
ORDER BY ranking_rentabilidad, zone, borough
LIMIT 10
