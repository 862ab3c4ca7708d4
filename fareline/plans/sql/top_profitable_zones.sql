SELECT * FROM zone_ranks ORDER BY ranking_rentabilidad, zone, borough LIMIT 10
