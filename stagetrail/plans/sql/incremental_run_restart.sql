with stored as (select *, 1::bigint as written_by_run from $fact_before_june),
seen as (from raw_status_events where loaded_at < '2025-07-01' and application_id is not null),
raw_applications as (from raw_applications where loaded_at < '2025-07-01'),
funnel_runs (run_at, mark) as (
    select timestamp '2025-06-01', null
    union all select '2025-06-15', max(status_at) from seen where loaded_at < '2025-06-01'
    union all select '2025-07-01', max(status_at) from seen where loaded_at < '2025-06-15'
),
last_runs as (
    select application_id, max(run_at::timestamp) as last_run_at
    from seen
    join funnel_runs
        on loaded_at < run_at::timestamp and (mark is null or status_at >= mark - interval 3 day)
    group by application_id
),
touched as (
    select application_id
    from raw_applications
    left join seen using (application_id), (select max(current_status_at) as mark from stored)
    where mark is null or status_at >= mark - interval 3 day
),
raw_status_events as (from seen join last_runs using (application_id) where loaded_at < last_run_at)
select
    application_id, current_status, current_status_at, decision_count, final_decision_outcome,
    furthest_stage_reached, is_terminal, is_stale, written_by_run
from (
    select * from stored anti join touched using (application_id)
    union all
    select *, 3 from $full_build semi join touched using (application_id)
)
