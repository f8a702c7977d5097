with stored as (from $funnel_before_june),
raw_status_events as (from raw_status_events where loaded_at < '2025-06-04'),
touched as (
    select application_id, bool_or(mark is null or status_at >= mark - interval 3 day) as anyway
    from raw_status_events, (select max(current_status_at) as mark from stored)
    where mark is null or status_at >= mark - interval 7 day
    group by application_id
)
select
    application_id,
    case
        when stored.application_id is null then 'INSERTED'
        when fresh is distinct from stored then 'UPDATED'
        else 'UNCHANGED'
    end as merge_action,
    not anyway as needs_wider_lookback,
    fresh.current_status,
    fresh.current_status_at
from $funnel_stages_build fresh
join touched using (application_id)
left join stored using (application_id)
