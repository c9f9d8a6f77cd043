SELECT mag_scale, bin_start, count(*) AS earthquakes_count,
       (sum(count(*)) OVER (PARTITION BY mag_scale ORDER BY bin_start DESC))::BIGINT AS at_or_above
FROM (SELECT translate(mag_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mag_scale,
             floor(mag * 2) / 2 AS bin_start
      FROM fact_earthquakes f JOIN dim_magnitude m ON m.id = f.magnitude_id)
GROUP BY mag_scale, bin_start
