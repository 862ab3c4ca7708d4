SELECT * FROM zone_ranks ORDER BY zone, borough
