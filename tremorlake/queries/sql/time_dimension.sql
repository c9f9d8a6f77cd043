SELECT row_number() OVER (ORDER BY time, r.id) AS id, time, year(time)::INT AS year, month(time)::INT AS month,
       hour(time)::INT AS hour, minute(time)::INT AS minute, second(time)::INT AS second,
       (microsecond(time) % 1000000)::INT AS microsecond, dayname(time) AS day_of_week
FROM raw_earthquakes r
