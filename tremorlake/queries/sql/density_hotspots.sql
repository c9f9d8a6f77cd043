WITH RECURSIVE dense AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY n DESC, lat_cell, lon_cell) AS cell
  FROM (SELECT floor(4 * latitude)::INT AS lat_cell, floor(4 * if(longitude = 180, -180, longitude))::INT AS lon_cell,
               count(*) AS n, max(mag) AS mag
        FROM placed_events GROUP BY lat_cell, lon_cell QUALIFY n >= 2 * avg(n) OVER ())
), links AS MATERIALIZED (
  SELECT a.cell AS a, b.cell AS b FROM dense a, dense b
  WHERE abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) IN (0, 1, 1439)
), reached(cell, other) AS (
  SELECT cell, cell FROM dense UNION SELECT cell, b FROM reached JOIN links ON a = other
)
SELECT arg_min(lat_cell, cell) AS lat_cell, arg_min(lon_cell, cell) AS lon_cell, count(*) AS cells,
       sum(n)::BIGINT AS earthquakes_count, max(mag) AS max_mag
FROM dense JOIN (SELECT cell, min(other) AS hotspot FROM reached GROUP BY cell) USING (cell) GROUP BY hotspot
