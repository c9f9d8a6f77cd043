SELECT id, try_cast(p.km AS INT) AS distance_km, nullif(upper(p.direction), '') AS direction,
       nullif(trim(p.locality, ' '), '') AS locality, nullif(trim(p.area, ' '), '') AS area
FROM (SELECT id, regexp_extract(trim(place, ' '),
                                '(?s)^(?:(\d{1,5}) [kK][mM] ([NESWnesw]{1,3}) [oO][fF] )?(?:(.*),)?(.*)$',
                                ['km', 'direction', 'locality', 'area']) AS p
      FROM raw_earthquakes)
