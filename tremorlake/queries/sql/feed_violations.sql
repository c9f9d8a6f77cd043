WITH rules(feed_name, column_name, kind, required, max_length) AS (VALUES
  ('id', 'id', 'text', true, 50), ('time', 'time', 'time', true, NULL),
  ('latitude', 'latitude', 'number', true, NULL), ('longitude', 'longitude', 'number', true, NULL),
  ('depth', 'depth', 'number', true, NULL), ('mag', 'mag', 'number', true, NULL),
  ('magtype', 'mag_type', 'text', true, 10), ('nst', 'nst', 'number', false, NULL),
  ('gap', 'gap', 'number', false, NULL), ('dmin', 'dmin', 'number', false, NULL),
  ('rms', 'rms', 'number', false, NULL), ('net', 'net', 'text', true, 10),
  ('updated', 'updated', 'time', true, NULL), ('place', 'place', 'text', true, 100),
  ('type', 'type', 'text', true, 50), ('horizontalerror', 'horizontal_error', 'number', false, NULL),
  ('deptherror', 'depth_error', 'number', false, NULL), ('magerror', 'mag_error', 'number', false, NULL),
  ('magnst', 'mag_nst', 'number', false, NULL), ('status', 'status', 'text', true, 40),
  ('locationsource', 'location_source', 'text', true, 10), ('magsource', 'mag_source', 'text', true, 10)
), fields AS (
  SELECT request_day, fetched_at, row_id, feed_name, nullif(field, '') AS f
  FROM (SELECT *, nullif(id, '') AS row_id FROM quake_feed)
  UNPIVOT INCLUDE NULLS (field FOR feed_name IN (COLUMNS(* EXCLUDE (request_day, fetched_at, row_id))))
)
SELECT request_day, fetched_at, row_id AS id, column_name,
       CASE WHEN f IS NULL THEN if(required, 'missing', NULL)
            WHEN kind = 'text' THEN if(length(f) > max_length, 'too_long', NULL)
            WHEN kind = 'number' AND regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(f AS DOUBLE)) THEN NULL
            WHEN kind = 'time' AND try_cast(f AS TIMESTAMPTZ) IS NOT NULL AND f NOT LIKE '0000%' AND regexp_full_match(
              f, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)') THEN NULL
            ELSE 'malformed' END AS rule,
       f AS field_text
FROM fields JOIN rules USING (feed_name) WHERE rule IS NOT NULL
