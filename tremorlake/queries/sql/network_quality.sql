SELECT net, strftime(time, '%Y-%m') AS month, count(*) AS events, avg(reviewed::INT) AS reviewed_share,
       quantile_cont(hours, 0.5) FILTER (reviewed) AS median_review_hours,
       quantile_cont(hours, 0.9) FILTER (reviewed) AS p90_review_hours,
       quantile_cont(horizontal_error, 0.5) AS median_horizontal_error
FROM (SELECT *, translate(status, 'REVIWD', 'reviwd') = 'reviewed' AS reviewed,
             (epoch_us(updated) - epoch_us(time)) / 3600e6 AS hours
      FROM raw_earthquakes)
GROUP BY ALL
