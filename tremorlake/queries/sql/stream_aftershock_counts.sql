SELECT id, time, mag, count(delay) AS followers, max(e.mag) AS max_follower_mag
FROM placed_events LEFT JOIN (FROM event_pairs WHERE delay > 0 AND delay <= 24 AND km <= 50) ON o.id = id
WHERE mag >= 6 GROUP BY ALL
