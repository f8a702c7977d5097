select
    user_id,
    ts::date as day,
    min(ts) filter (kind = 'signup') as signup_at,
    min(ts) filter (kind = 'view') as view_at,
    min(ts) filter (kind = 'click') as click_at,
    min(ts) filter (kind = 'purchase') as purchase_at,
    coalesce(arg_max(kind, list_position(['signup', 'view', 'click', 'purchase'], kind)), 'UNKNOWN')
        as furthest_stage_reached,
    last(kind order by ts, event_id, kind nulls first) as current_type,
    nullif(count(*) filter (kind = 'click'), 0) as click_count
from (select *, lower(trim(event_type, ' ')) as kind from events)
where user_id is not null and ts is not null
group by all
