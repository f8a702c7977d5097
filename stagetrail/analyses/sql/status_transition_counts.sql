select
    previous_status as from_status,
    status as to_status,
    count(*) as moves,
    count(distinct application_id) as applications,
    moves / sum(moves) over (partition by from_status) as share_of_from,
    avg(epoch_us(status_at) - epoch_us(previous_at)) / 1e6 as avg_seconds
from $ordered_events
where place > 1
group by from_status, to_status
