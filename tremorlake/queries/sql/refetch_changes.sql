WITH refetches AS (
  SELECT *, lag(fetched_at) OVER (PARTITION BY request_day ORDER BY fetched_at) AS previous_at
  FROM (SELECT DISTINCT request_day, fetched_at FROM quake_feed) QUALIFY previous_at IS NOT NULL
), ids AS (
  SELECT request_day, fetched_at, id, max(updated) AS updated FROM typed_feed
  WHERE NOT stray AND id IS NOT NULL GROUP BY ALL
), earlier AS (
  SELECT r.request_day, r.fetched_at, id, updated
  FROM refetches r JOIN ids ON ids.request_day = r.request_day AND ids.fetched_at = previous_at
), compared AS (
  SELECT request_day, fetched_at, ids.id IS NOT NULL AS has, earlier.id IS NOT NULL AS had,
         ids.updated > earlier.updated AS newer
  FROM ids FULL JOIN earlier USING (request_day, fetched_at, id)
)
SELECT request_day, fetched_at, (fetched_at::DATE - request_day)::INT AS age_days, count(*) FILTER (has) AS events,
       count(*) FILTER (NOT had) AS added, count(*) FILTER (NOT has) AS withdrawn, count(*) FILTER (newer) AS revised
FROM refetches LEFT JOIN compared USING (request_day, fetched_at) GROUP BY ALL
