SELECT * FROM city_means
