with added as (
    select distinct on (event_id) *
    from $stream_append_raw_events anti join raw_status_events using (event_id)
    order by message_id
),
raw_status_events as (from raw_status_events union all by name from added)
select * from $funnel_stages_build
