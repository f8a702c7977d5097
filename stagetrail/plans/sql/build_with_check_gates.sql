with models (model, ancestors, row_count) as (
    select 'stg_applications', []::text[], count(*) from raw_applications
    union all select 'stg_events', [], count(*) from raw_status_events
    union all select 'stg_products', [], count(*) from raw_products
    union all select 'int_occurrences', ['stg_events'], count(*) from $status_occurrences
    union all select 'int_funnel_stages', ['stg_events', 'int_occurrences'], count(*)
        from $funnel_stages_build
    union all select 'fct_events', ['stg_events', 'stg_applications'], count(*)
        from raw_status_events
    union all select 'dim_products', ['stg_products'], count(*) from raw_products
    union all select
        'fct_applications',
        ['stg_applications', 'stg_products', 'stg_events', 'int_occurrences', 'int_funnel_stages'],
        count(*)
        from raw_applications
),
found as (
    select
        model,
        count(*) filter (result = 'ERROR') as errors,
        count(*) filter (result = 'WARN') as warnings
    from $check_suite_run
    group by model
),
judged as (
    select *, exists (from found f where f.errors > 0 and f.model in m.ancestors) as skipped
    from models m
    join found using (model)
)
select
    model,
    case when skipped then 'SKIPPED' when errors > 0 then 'FAILED' else 'PASSED' end as state,
    if(skipped, null, errors) as error_checks,
    if(skipped, null, warnings) as warn_checks,
    if(skipped, null, row_count) as row_count
from judged
