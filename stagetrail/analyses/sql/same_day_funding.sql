with decisions as (
    select distinct on (application_id) application_id, status_at, decision_outcome
    from $ordered_events
    where status = 'DECISIONED'
    order by place desc
)
select
    date_trunc('week', status_at)::date as decision_week,
    channel,
    count(*) as approved,
    count(funded_at) as funded,
    count(*) filter (funded_at::date = status_at::date) as funded_same_day,
    funded_same_day / nullif(funded, 0) as same_day_rate
from decisions join $full_build using (application_id)
where decision_outcome = 'APPROVED'
group by decision_week, channel
