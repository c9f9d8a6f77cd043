SELECT * FROM star_marts
