SELECT id, 'latitude' AS rule, latitude AS observed FROM raw_earthquakes WHERE latitude NOT BETWEEN -90 AND 90
UNION ALL SELECT id, 'longitude', longitude FROM raw_earthquakes WHERE longitude NOT BETWEEN -180 AND 180
UNION ALL SELECT id, 'depth', depth FROM raw_earthquakes WHERE depth NOT BETWEEN -100 AND 1000
UNION ALL SELECT id, 'mag', mag FROM raw_earthquakes WHERE mag NOT BETWEEN -5 AND 10
UNION ALL SELECT id, 'gap', gap FROM raw_earthquakes WHERE gap NOT BETWEEN 0 AND 360
UNION ALL SELECT id, 'updated', (epoch_us(updated) - epoch_us(time)) / 1e6 FROM raw_earthquakes WHERE updated < time
