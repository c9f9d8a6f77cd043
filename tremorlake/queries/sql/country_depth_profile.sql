SELECT country, count(*) AS earthquakes_count, count(*) FILTER (depth < 70) AS shallow,
       count(*) FILTER (depth >= 70 AND depth < 300) AS intermediate, count(*) FILTER (depth >= 300) AS deep,
       median(depth) AS median_depth, max(mag) AS max_mag
FROM measured_facts GROUP BY country
