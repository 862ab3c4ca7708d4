SELECT zone, borough, ingreso_promedio_milla, ranking_rentabilidad FROM zone_ranks
