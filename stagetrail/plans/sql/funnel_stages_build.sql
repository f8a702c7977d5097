select
    application_id,
    min(status_at) filter (status = 'SUBMITTED') as submitted_at,
    min(status_at) filter (status = 'UNDERWRITING') as underwriting_started_at,
    min(status_at) filter (status = 'DECISIONED') as first_decisioned_at,
    max(status_at) filter (status = 'DECISIONED') as final_decision_at,
    nullif(count(*) filter (status = 'DECISIONED'), 0) as decision_count,
    last(decision_outcome order by status_at nulls first, event_id)
        filter (status = 'DECISIONED') as final_decision_outcome,
    last(decline_reason_code order by status_at nulls first, event_id)
        filter (status = 'DECISIONED') as final_decline_reason_code,
    min(status_at) filter (status = 'FUNDED') as funded_at,
    min(status_at) filter (status = 'WITHDRAWN') as withdrawn_at,
    min(status_at) filter (status = 'EXPIRED') as expired_at,
    last(status order by status_at nulls first, event_id) as current_status,
    max(status_at) as current_status_at
from $clean_events
where application_id is not null
group by application_id
