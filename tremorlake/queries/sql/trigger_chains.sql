WITH RECURSIVE parents AS MATERIALIZED (
  SELECT id, o.id AS parent_id FROM placed_events
  LEFT JOIN (FROM event_pairs WHERE o.mag > e.mag AND delay > 0 AND delay <= 24 AND km <= 20) ON e.id = id
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY o.t DESC, o.id) = 1
), chains AS (
  SELECT id, parent_id, id AS root_id, 0 AS generation FROM parents WHERE parent_id IS NULL
  UNION ALL SELECT p.id, p.parent_id, root_id, generation + 1 FROM parents p JOIN chains c ON c.id = p.parent_id
)
SELECT * FROM chains
