with standing as (
    select
        midnight,
        arg_max_null(status, (status_at, event_id)) as latest_status,
        max(status_at) as latest_at
    from $clean_events
    join generate_series(date '2025-01-02', date '2025-07-01', interval 1 day) t (midnight)
        on status_at < midnight
    where application_id is not null
    group by midnight, application_id
    having count(*) filter (status in ('FUNDED', 'WITHDRAWN', 'EXPIRED')) = 0
        and arg_max_null(decision_outcome, (status_at, event_id)) filter (status = 'DECISIONED')
            is distinct from 'DECLINED'
)
select
    midnight::date - 1 as day,
    latest_status as status,
    count(*) as open_applications,
    count(*) filter (latest_at < midnight - interval 14 day) as stale_applications
from standing
group by all
