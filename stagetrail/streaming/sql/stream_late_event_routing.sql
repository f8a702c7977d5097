select event_id, application_id, status_at, loaded_at, case
    when status_at is null then 'UNTIMED'
    when loaded_at > status_at + interval 3 day then 'LATE'
    when loaded_at < status_at - interval 3 day then 'FUTURE'
end as route
from raw_status_events
where route is not null
