select
    event_id,
    count(*) as copies,
    min(application_id) as application_id,
    min(event_source) as event_source
from raw_status_events
group by event_id
having copies > 1
