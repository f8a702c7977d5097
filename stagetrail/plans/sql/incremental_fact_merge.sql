with stored as (from $fact_before_june),
touched as (
    select application_id
    from raw_applications
    left join raw_status_events using (application_id),
    (select max(current_status_at) as mark from stored)
    where mark is null or status_at >= mark - interval 3 day
),
-- The events that the merged funnel table reflects.
raw_status_events as (
    select e.*
    from raw_status_events e, (select max(current_status_at) as mark from $funnel_before_june)
    qualify loaded_at < '2025-06-01' or mark is null
        or max(status_at) over (partition by application_id) >= mark - interval 3 day
)
select * from stored anti join touched using (application_id)
union all
select * from $full_build semi join touched using (application_id)
