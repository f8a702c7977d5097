-- Every run takes in the latest event that it sees, so its successor's mark is that event's time.
with runs as (
    select run_at, (
        select max(status_at) from raw_status_events
        where application_id is not null
            and loaded_at < run_at - interval 15 minute
            and run_at > '2025-06-03 09:00'
    ) as mark
    from generate_series(
        timestamp '2025-06-03 09:00', timestamp '2025-06-03 10:00', interval 15 minute
    ) t (run_at)
),
last_runs as (
    select application_id, max(run_at) as last_run_at
    from raw_status_events
    join runs on loaded_at < run_at and (mark is null or status_at >= mark - interval 6 hour)
    group by application_id
),
raw_status_events as (
    from raw_status_events join last_runs using (application_id) where loaded_at < last_run_at
)
select * from $funnel_stages_build join last_runs using (application_id)
