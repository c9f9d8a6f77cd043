SELECT row_number() OVER (ORDER BY time, r.id) AS id, mag, mag_type, mag_error, mag_source FROM raw_earthquakes r
