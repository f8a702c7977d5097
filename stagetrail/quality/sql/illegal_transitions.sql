with moves as (
    select
        *,
        lag(status, 1, 'START') over history as from_status,
        lag(decision_outcome) over history as from_outcome
    from (select distinct * from $clean_events)
    where application_id is not null and status_at is not null and status in $known_statuses
    window history as (partition by application_id order by status_at, event_id)
)
select event_id, application_id, from_status, status as to_status, status_at
from moves
where status <> from_status and not case from_status
    when 'START' then status = 'SUBMITTED'
    when 'SUBMITTED' then status in ('UNDERWRITING', 'WITHDRAWN', 'EXPIRED')
    when 'UNDERWRITING' then status in ('DECISIONED', 'WITHDRAWN', 'EXPIRED')
    when 'DECISIONED'
        then status in ('FUNDED', 'WITHDRAWN') and from_outcome is distinct from 'DECLINED'
    else false
end
