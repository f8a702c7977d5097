with stored as (from $incremental_fact_merge),
fresh as (from $full_build),
cells as (
    from (select columns(*)::text from stored union all select columns(*)::text from fresh)
    unpivot include nulls (cell for name in (columns(* exclude (application_id))))
),
changes as (
    select application_id, string_agg(distinct name, ',' order by name) as names
    from (select application_id, name, cell from cells group by all having count(*) = 1)
    group by application_id
)
select
    application_id,
    if(stored.application_id is null, 'ADDED', 'CHANGED') as change_type,
    if(stored.application_id is null, null, names) as changed_columns,
    stored.current_status as old_status,
    fresh.current_status as new_status
from fresh
join changes using (application_id)
left join stored using (application_id)
