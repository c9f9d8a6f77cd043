SELECT country, (row_number() OVER (PARTITION BY country ORDER BY mag DESC, time, id))::INT AS event_rank,
       id, time, mag, mag_type, depth, place
FROM wide_facts QUALIFY event_rank <= 10
