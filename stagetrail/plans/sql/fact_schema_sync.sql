with stored as (
    select application_id, channel, current_status, current_status_at from $fact_before_june
),
rebuilt as (
    select
        application_id, channel, current_status, current_status_at, requested_amount,
        count(event_id) as event_count
    from $full_build
    left join raw_status_events using (application_id),
    (select max(current_status_at) as mark from stored)
    group by all
    having bool_or(mark is null or status_at >= mark - interval 3 day)
)
select * from rebuilt
union all by name
select * from stored anti join rebuilt using (application_id)
