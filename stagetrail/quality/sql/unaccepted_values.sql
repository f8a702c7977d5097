select column_name, bad_value, count(*) as n_records, min(loaded_at) as first_loaded_at
from (
    select 'channel' as column_name, channel as bad_value, loaded_at from $clean_applications
    where channel not in ('web', 'mobile', 'branch', 'partner')
    union all
    select 'status', status, loaded_at from $clean_events where status not in $known_statuses
    union all
    select 'decision_outcome', decision_outcome, loaded_at from $clean_events
    where decision_outcome not in ('APPROVED', 'DECLINED')
)
group by all
