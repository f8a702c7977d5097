select
    submitted_at::date as day,
    count(*) as row_count,
    avg(count(*)) over baseline as rolling_avg,
    stddev_samp(count(*)) over baseline as rolling_stddev
from $full_build
where submitted_at is not null
group by day
window baseline as (order by day rows 14 preceding exclude current row)
qualify rolling_stddev > 0 and abs(row_count - rolling_avg) - 3 * rolling_stddev > 1e-9
