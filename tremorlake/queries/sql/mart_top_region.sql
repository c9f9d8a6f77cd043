SELECT date, name AS region, earthquakes_count FROM star_marts WHERE mart = 'region_count'
