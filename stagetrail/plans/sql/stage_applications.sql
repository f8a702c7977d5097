select * exclude (loaded_at) rename (attributes as attributes_json) from $clean_applications
