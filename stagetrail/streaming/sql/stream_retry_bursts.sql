with gaps as (
    select *, (status_at - lag(status_at) over series <= interval 10 minute) is not true as opens
    from $ordered_events
    window series as (partition by application_id, status order by place)
)
select
    application_id, status,
    min(status_at) as burst_start,
    max(status_at) as burst_end,
    count(*) as events
from (
    select *, sum(opens::int) over (partition by application_id, status order by place) as burst
    from gaps
)
group by application_id, status, burst
having count(*) >= 3
