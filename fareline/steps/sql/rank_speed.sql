SELECT zone, borough, velocidad_promedio_mph, ranking_eficiencia FROM zone_ranks
