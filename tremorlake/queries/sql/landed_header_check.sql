SELECT object_key, len(header)::INT AS column_count, header[1] = '' AS has_index,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN header], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF n NOT IN names AND n != ''], ','), '') AS extra_columns,
       [n FOR n IN header IF n IN names] != [n FOR n IN names IF n IN header] AS reordered,
       list_has_all(header, names) AS loadable
FROM landed_lines, feed_header WHERE record_no = 0
