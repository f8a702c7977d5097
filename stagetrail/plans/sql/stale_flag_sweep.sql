select * from (
    select
        application_id, current_status, current_status_at,
        is_stale as was_stale,
        if(is_terminal, false, current_status_at + interval 14 day < '2025-07-01') as is_stale
    from $incremental_fact_merge
)
where was_stale is distinct from is_stale
