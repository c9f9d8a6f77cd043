SELECT date, earthquakes_count FROM star_marts WHERE mart = 'all_count'
