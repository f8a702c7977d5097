with latest as (
    select distinct on (snapshot_at, only_known, application_id) snapshot_at, only_known, status
    from $clean_events
    join generate_series(date '2025-02-01', date '2025-07-01', interval 1 month) s (snapshot_at)
        on status_at < snapshot_at
    join (values (false), (true)) v (only_known) on loaded_at < snapshot_at or not only_known
    where application_id is not null
    order by status_at desc, event_id desc
)
select
    snapshot_at, status,
    count(*) filter (not only_known) as actual_applications,
    count(*) filter (only_known) as known_applications
from latest
group by all
