select distinct on (event_id) * from $clean_events
