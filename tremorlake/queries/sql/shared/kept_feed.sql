-- The text of each day's newest fetch without its strays.
SELECT request_day, nullif(COLUMNS(* EXCLUDE (request_day, fetched_at)), '') AS '\0' FROM latest_feed f
WHERE NOT coalesce(
  regexp_full_match(
    f.time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
  AND f.time NOT LIKE '0000%'
  AND make_timestamp(epoch_us(try_cast(f.time AS TIMESTAMPTZ)))::DATE != request_day, false)
