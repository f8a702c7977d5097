-- Each timed event with an application and a status, once, with its predecessor.
select
    *,
    lag(status) over history as previous_status,
    lag(status_at) over history as previous_at,
    row_number() over history as place
from (select distinct * from $clean_events)
where application_id is not null and status is not null and status_at is not null
window history as (partition by application_id order by status_at, event_id)
