select
    status_at::date as day,
    status,
    count(distinct event_id) as events,
    count(distinct event_id) filter (loaded_at::date > status_at::date) as late_events
from $clean_events
where loaded_at between status_at - interval 3 day and status_at + interval 3 day
group by all
