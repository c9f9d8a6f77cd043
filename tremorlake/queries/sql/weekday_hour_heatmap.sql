SELECT day_of_week, hour, count(*) AS earthquakes_count,
       count(*) / sum(count(*)) OVER (PARTITION BY day_of_week) AS weekday_share
FROM fact_earthquakes f JOIN dim_time t ON t.id = f.time_id GROUP BY day_of_week, hour
