with recursive counts as materialized (
    select submitted_at::date as day, count(*) as n from $full_build group by all
),
judged (day, row_count, baseline_avg, baseline_stddev, is_anomaly, normal) as (
    select date '2024-12-31', 0::bigint, null::double, null::double, false, []::bigint[]
    union all
    select
        j.day + 1,
        coalesce(n, 0) as today,
        if(len(normal) = 14, list_avg(normal), null) as mean,
        if(len(normal) = 14, list_stddev_samp(normal), null) as spread,
        (spread > 0 and abs(today - mean) - 3 * spread > 1e-9) is true as is_odd,
        if(is_odd, normal, list_prepend(today, normal)[:14])
    from judged j
    left join counts c on c.day = j.day + 1
    where j.day < '2025-06-30'
)
select * exclude (normal) from judged where day >= '2025-01-01'
