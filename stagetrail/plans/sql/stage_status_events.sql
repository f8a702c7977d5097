select * exclude (loaded_at) from $clean_events
