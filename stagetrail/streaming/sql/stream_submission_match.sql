with submissions as (
    select application_id, min(status_at) as first_submitted_at
    from $clean_events
    where status = 'SUBMITTED' and application_id is not null
    group by application_id
)
select
    application_id, created_at, first_submitted_at,
    date_diff('minute', created_at, first_submitted_at) as gap_minutes,
    case
        when a.application_id is null then 'NO_RECORD'
        when s.application_id is null then 'NO_EVENT'
        when gap_minutes is null then 'UNTIMED'
        when gap_minutes between -5 and 5 then 'MATCHED'
        else 'GAP'
    end as verdict
from raw_applications a
full join submissions s using (application_id)
