select
    channel,
    replace(name, 'hours_', '') as step,
    count(*) as applications,
    quantile_cont(hours, 0.5) as p50_hours,
    quantile_cont(hours, 0.9) as p90_hours,
    quantile_cont(hours, 0.99) as p99_hours,
    max(hours) as max_hours
from (unpivot $full_build on columns('^hours_') into name name value hours)
group by all
