WITH streaks AS (
  SELECT country, region, min(event_date) AS first_day, max(event_date) AS last_day,
         count(DISTINCT event_date) AS streak_days, count(*) AS streak_events
  FROM (SELECT *, event_date - (dense_rank() OVER (PARTITION BY country, region ORDER BY event_date))::INT AS run
        FROM located_facts)
  GROUP BY country, region, run
)
SELECT country, region, (sum(streak_days) OVER w)::BIGINT AS active_days, count(*) OVER w AS streaks,
       first_day, last_day, streak_days, streak_events
FROM streaks WINDOW w AS (PARTITION BY country, region)
QUALIFY row_number() OVER (PARTITION BY country, region ORDER BY streak_days DESC, first_day) = 1
