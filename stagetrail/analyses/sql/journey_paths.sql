with journeys as (
    select application_id, string_agg(status, '>' order by place) as steps
    from (
        select application_id, status, min(place) as place
        from $ordered_events
        where status <> ''
        group by all
    )
    group by application_id
)
select
    coalesce(steps, '') as path,
    count(*) as applications,
    count(*) / (select count(*) from raw_applications) as share
from raw_applications
left join journeys using (application_id)
group by path
