SELECT coalesce(greatest(max(time_id), (SELECT max(id) FROM dim_time)), 0) AS last_time,
       coalesce(greatest(max(location_id), (SELECT max(id) FROM dim_location)), 0) AS last_location,
       coalesce(greatest(max(magnitude_id), (SELECT max(id) FROM dim_magnitude)), 0) AS last_magnitude
FROM fact_earthquakes
