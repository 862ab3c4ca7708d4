SELECT * FROM zone_means ORDER BY zone, borough
