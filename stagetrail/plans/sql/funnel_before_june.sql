with raw_status_events as (from raw_status_events where loaded_at < '2025-06-01')
select * from $funnel_stages_build
