with valid as (
    select distinct * from raw_status_events anti join $quarantine_invalid_events using (event_id)
),
raw_status_events as (from valid)
select * from $full_build
