select
    channel, status,
    count(distinct application_id) as applications,
    max(status_at) as last_event_at
from $clean_events
left join $clean_applications using (application_id)
where application_id is not null and status_at is not null and status in $known_statuses
group by all
