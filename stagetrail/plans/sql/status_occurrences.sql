select distinct on (application_id, status)
    application_id, status,
    min(status_at) over series as first_status_at,
    status_at as last_status_at,
    count(*) over series as occurrence_count,
    decision_outcome as latest_decision_outcome,
    decline_reason_code as latest_decline_reason_code,
    event_source as latest_event_source
from $clean_events
window series as (partition by application_id, status)
order by status_at desc nulls last, event_id desc
