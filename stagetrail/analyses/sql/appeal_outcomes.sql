with decided as (
    select
        first(decision_outcome order by place) as first_outcome,
        first(decline_reason_code order by place) as first_reason,
        last(decision_outcome order by place) = 'APPROVED' as is_overturned,
        count(*) as decisions,
        date_diff('hour', min(status_at), max(status_at)) as hours,
        is_funded
    from $ordered_events join $full_build using (application_id)
    where status = 'DECISIONED'
    group by application_id, is_funded
)
select
    first_reason,
    count(*) as declined,
    count(*) filter (decisions > 1) as redecided,
    count(*) filter (is_overturned) as overturned,
    count(*) filter (is_overturned and is_funded) as overturned_funded,
    avg(hours) filter (is_overturned) as avg_hours_to_overturn
from decided
where first_outcome = 'DECLINED'
group by first_reason
