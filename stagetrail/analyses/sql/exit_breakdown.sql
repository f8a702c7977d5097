select
    channel,
    if(expired_at is null or withdrawn_at <= expired_at, 'WITHDRAWN', 'EXPIRED') as exit_type,
    furthest_stage_reached,
    count(*) as applications,
    sum(requested_amount) as requested_total,
    avg(date_diff('hour', submitted_at, least(withdrawn_at, expired_at))) as avg_hours_to_exit
from $full_build
where coalesce(withdrawn_at, expired_at) is not null and funded_at is null
group by all
