SELECT *, epoch_us(time) AS t FROM raw_earthquakes WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
