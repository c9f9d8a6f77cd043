WITH RECURSIVE links AS MATERIALIZED (
  SELECT e.id AS a, o.id AS b FROM event_pairs WHERE abs(delay) <= 1 AND km <= 10
), labels(id, label) USING KEY (id) AS (
  SELECT id, id FROM placed_events
  UNION ALL
  SELECT b, min(changed.label) FROM labels changed JOIN links ON a = changed.id JOIN recurring.labels old ON old.id = b
  WHERE changed.label < old.label GROUP BY b
)
SELECT id, label AS sequence_id, count(*) OVER (PARTITION BY label) AS sequence_size FROM labels
