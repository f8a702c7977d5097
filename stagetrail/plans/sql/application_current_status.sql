select distinct on (application_id)
    application_id,
    status as current_status,
    status_at as current_status_at,
    count(*) over (partition by application_id) as event_count
from $clean_events
where application_id is not null
order by status_at desc nulls last, event_id desc
