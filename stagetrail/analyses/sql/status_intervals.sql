with runs as (
    select application_id, status, min(place) as place, min(status_at) as valid_from, count(*) as n
    from (
        select *, place - row_number() over (partition by application_id, status order by place) run
        from $ordered_events
    )
    group by application_id, status, run
)
select
    application_id,
    row_number() over history as interval_number,
    status,
    valid_from,
    lead(valid_from) over history as valid_to,
    n as events,
    (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 as seconds_in_status
from runs
window history as (partition by application_id order by place)
