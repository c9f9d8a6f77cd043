SELECT date, name AS country, earthquakes_count FROM star_marts WHERE mart = 'country_count'
