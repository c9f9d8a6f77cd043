-- Fetches taken one by one. A scenario says which fetches there are and what the raw table starts as.
WITH RECURSIVE offered AS (
  SELECT 'all fetches onto raw' AS scenario, fetched_at AS turn, * FROM typed_feed
  UNION ALL SELECT 'latest fetches onto empty', request_day, * FROM typed_latest
  UNION ALL SELECT unnest(['landed onto raw', 'landed onto empty']), request_day,
                   * EXCLUDE (origin) REPLACE (valid AND request_day NOT IN (
                     SELECT request_day FROM landed_lines, feed_header WHERE NOT list_has_all(header, names)) AS valid)
            FROM typed_rows WHERE origin = 'landed'
), fetches AS MATERIALIZED (
  SELECT scenario, request_day, fetched_at, count(*) AS fetched_rows, count(*) FILTER (NOT stray) AS kept_rows,
         bool_and(stray OR valid) AS valid, list(id) FILTER (NOT stray) AS ids,
         row_number() OVER (PARTITION BY scenario ORDER BY turn, request_day) AS step
  FROM offered GROUP BY scenario, turn, request_day, fetched_at
), target AS (
  SELECT scenario, 0::BIGINT AS step, '' AS outcome,
         if(scenario LIKE '% raw', (SELECT coalesce(list(DISTINCT time::DATE), []) FROM raw_earthquakes), []) AS days,
         if(scenario LIKE '% raw', (SELECT coalesce(list(id), []) FROM raw_earthquakes), []) AS ids
  FROM (SELECT DISTINCT scenario FROM fetches)
  UNION ALL
  SELECT f.scenario, f.step,
         CASE WHEN list_contains(t.days, request_day) THEN 'skipped' WHEN kept_rows = 0 THEN 'empty'
              WHEN NOT valid THEN 'invalid' WHEN list_unique(f.ids) < kept_rows THEN 'repeated_id'
              WHEN list_has_any(f.ids, t.ids) THEN 'known_id' ELSE 'loaded' END AS verdict,
         if(verdict = 'loaded', list_append(t.days, request_day), t.days), if(verdict = 'loaded', t.ids || f.ids, t.ids)
  FROM target t JOIN fetches f ON f.scenario = t.scenario AND f.step = t.step + 1
)
SELECT scenario, request_day, fetched_at, fetched_rows, kept_rows, outcome
FROM fetches JOIN target USING (scenario, step)
