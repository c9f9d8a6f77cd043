-- Every line of every landed file as a list of fields; line 0 is the header.
SELECT object_key, request_day, record_no, fields,
       first(fields) OVER (PARTITION BY object_key ORDER BY record_no) AS header
FROM (
  SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,\n]*)[,\n]', 1)] AS fields
  FROM (SELECT object_key, request_day, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
        FROM (SELECT *, regexp_extract_all(body, '(?:[^"\n]|"[^"]*")*\n') AS lines FROM landed_files)))
