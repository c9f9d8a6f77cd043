SELECT request_day, column_name, count(f) AS filled_count,
       CASE WHEN count(f) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(f, '[+-]?\d+')) THEN 'integer'
            WHEN count(f) = count(*) FILTER (
              regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(f AS DOUBLE)))
              THEN 'double'
            WHEN count(f) = count(try_cast(f AS TIMESTAMPTZ)) FILTER (regexp_full_match(
              f, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'))
              THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (SELECT request_day, column_name, if(record_no > 0, nullif(field, ''), NULL) AS f
      FROM (SELECT request_day, record_no, unnest(header) AS column_name, unnest(fields) AS field FROM landed_lines))
WHERE column_name != '' GROUP BY ALL
