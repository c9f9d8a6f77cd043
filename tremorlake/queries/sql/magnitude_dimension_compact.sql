SELECT f.id, f.magnitude_id AS old_magnitude_id, coalesce(survivor, f.magnitude_id) AS magnitude_id,
       coalesce(size, 0) AS group_rows
FROM fact_earthquakes f
LEFT JOIN (SELECT id, min(id) OVER w AS survivor, count(*) OVER w AS size FROM dim_magnitude
           WINDOW w AS (PARTITION BY mag, mag_type, mag_error, mag_source)) m ON m.id = f.magnitude_id
