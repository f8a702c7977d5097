select * from $full_build semi join raw_status_events using (application_id)
