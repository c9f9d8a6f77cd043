SELECT object_key, request_day, record_no,
       f[1] AS time, f[2] AS latitude, f[3] AS longitude, f[4] AS depth, f[5] AS mag, f[6] AS magtype, f[7] AS nst,
       f[8] AS gap, f[9] AS dmin, f[10] AS rms, f[11] AS net, f[12] AS id, f[13] AS updated, f[14] AS place,
       f[15] AS type, f[16] AS horizontalerror, f[17] AS deptherror, f[18] AS magerror, f[19] AS magnst,
       f[20] AS status, f[21] AS locationsource, f[22] AS magsource
FROM (SELECT *, [nullif(fields[list_position(header, name)], '') FOR name IN names] AS f
      FROM landed_lines, feed_header WHERE record_no > 0)
