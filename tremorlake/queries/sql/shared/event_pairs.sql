-- Each event e with every event o that is at most a week and 100 km away; delay is e's time less o's, in hours.
SELECT e, o, (e.t - o.t) / 3600e6 AS delay,
       2 * 6371 * asin(least(1, sqrt(
         sin(radians(e.latitude - o.latitude) / 2) ^ 2
         + cos(radians(e.latitude)) * cos(radians(o.latitude)) * sin(radians(e.longitude - o.longitude) / 2) ^ 2
       ))) AS km
FROM placed_events e JOIN placed_events o ON o.latitude BETWEEN e.latitude - 1 AND e.latitude + 1
WHERE abs(delay) <= 168 AND km <= 100
