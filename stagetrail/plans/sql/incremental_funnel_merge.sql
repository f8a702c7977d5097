with stored as (from $funnel_before_june),
touched as (
    select application_id
    from raw_status_events, (select max(current_status_at) as mark from stored)
    where mark is null or status_at >= mark - interval 3 day
)
select * from stored anti join touched using (application_id)
union all
select * from $funnel_stages_build semi join touched using (application_id)
