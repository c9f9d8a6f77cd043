SELECT *, time::DATE AS event_date FROM wide_facts
