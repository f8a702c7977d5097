with raw_status_events as (from raw_status_events where loaded_at < '2025-06-01'),
raw_applications as (from raw_applications where loaded_at < '2025-06-01')
select * replace (
    if(is_terminal, false, current_status_at + interval 14 day < '2025-06-01') as is_stale
)
from $full_build
