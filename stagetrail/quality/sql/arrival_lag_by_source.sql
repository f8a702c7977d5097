select
    event_source,
    count(*) as events,
    quantile_cont(lag, 0.5) as median_lag_seconds,
    quantile_cont(lag, 0.99) as p99_lag_seconds,
    max(lag) as max_lag_seconds,
    count(*) filter (lag > 3 * 86400) as over_3_days,
    count(*) filter (lag > 7 * 86400) as over_7_days,
    count(*) filter (lag < 0) as ahead_of_arrival
from (
    select distinct event_id, event_source, (epoch_us(loaded_at) - epoch_us(status_at)) / 1e6 as lag
    from raw_status_events
    where status_at is not null
)
group by event_source
