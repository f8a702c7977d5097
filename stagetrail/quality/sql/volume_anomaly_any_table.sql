with counts as (
    select source_table, n, k, day, count(*) as row_count
    from (
        select 'orders' as source_table, 14 as n, 3 as k, o_orderdate::date as day from orders
        union all select 'events', 7, 2, ts::date from events
        union all select 'lineitem', 28, 3, l_shipdate::date from lineitem
    )
    where day is not null
    group by all
)
select
    source_table, day, row_count,
    avg(row_count) over baseline as rolling_avg,
    stddev_samp(row_count) over baseline as rolling_stddev
from counts
window baseline as (partition by source_table order by day rows n preceding exclude current row)
qualify rolling_stddev > 0 and abs(row_count - rolling_avg) - k * rolling_stddev > 1e-9
