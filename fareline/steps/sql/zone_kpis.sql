SELECT * FROM zone_means
