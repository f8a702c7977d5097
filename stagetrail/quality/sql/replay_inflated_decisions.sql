select
    application_id,
    sum(copies)::bigint as decision_count,
    count(*) as decisions,
    count(*) = 1 as is_false_redecision
from (
    select application_id, count(*) as copies
    from $clean_events
    where status = 'DECISIONED' and application_id is not null
    group by application_id, event_id
)
group by application_id
having max(copies) > 1
