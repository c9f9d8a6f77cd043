SELECT id, l.region AS old_region, l.country AS old_country, n.region, n.country
FROM dim_location l JOIN nearest_place n USING (latitude, longitude)
WHERE (l.region != n.region OR l.country != n.country) AND length(n.region) <= 50 AND length(n.country) <= 50
