with counts as (
    select c.channel, d.day::date as day, count(application_id) as row_count
    from unnest(['web', 'mobile', 'branch', 'partner']) c (channel)
    join generate_series(date '2025-01-01', date '2025-06-30', interval 1 day) d (day) on true
    left join $full_build f on f.channel = c.channel and submitted_at::date = d.day
    group by all
),
baselines as (
    select
        *,
        avg(row_count) over baseline as rolling_avg,
        stddev_samp(row_count) over baseline as rolling_stddev
    from counts
    window baseline as (partition by channel order by day rows 14 preceding exclude current row)
)
select channel, day, case
    when row_count = 0 and rolling_avg >= 1 then 'SILENT'
    when rolling_stddev > 0 and row_count - rolling_avg - 3 * rolling_stddev > 1e-9 then 'SPIKE'
    when rolling_stddev > 0 and rolling_avg - row_count - 3 * rolling_stddev > 1e-9 then 'DROP'
end as alert, row_count, rolling_avg, rolling_stddev
from baselines
where day >= '2025-01-15' and alert is not null
