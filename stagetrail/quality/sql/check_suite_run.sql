select *, case
    when bool_or(result = 'ERROR') over () then 'ERROR'
    when bool_or(result = 'WARN') over () then 'WARN'
    else 'PASS'
end as run_result
from (
    select 'staging' as layer, * from $staging_checks
    union all select 'intermediate', * from $intermediate_checks
    union all select 'marts', * from $mart_checks
)
