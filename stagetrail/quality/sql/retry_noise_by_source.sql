select
    event_source, status,
    count(*) as log_rows,
    count(*) - count(distinct event_id) as replays,
    count(distinct event_id) filter (place = 1) as first_events,
    count(distinct event_id) filter (place > 1) as repeat_events,
    count(distinct application_id) filter (place > 1) as repeating_applications
from (
    select *, rank() over (
        partition by application_id, status order by status_at nulls last, event_id
    ) as place
    from $clean_events
    where application_id is not null
)
group by all
