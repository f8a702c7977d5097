with arrivals as (select distinct * from raw_status_events where application_id is not null),
marks as (
    select midnight, (select max(status_at) from arrivals where loaded_at < midnight) as mark
    from generate_series(date '2025-06-01', date '2025-06-30', interval 1 day) t (midnight)
)
select
    midnight::date as day,
    mark as high_water_mark,
    count(event_id) as arrived,
    count(*) filter (status_at < mark - interval 3 day) as behind_window,
    count(distinct application_id) filter (status_at < mark - interval 3 day)
        as affected_applications,
    (mark - interval 3 day > midnight) is true as window_in_future
from marks
left join arrivals on loaded_at::date = midnight
group by midnight, mark
