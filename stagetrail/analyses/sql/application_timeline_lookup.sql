select event_sequence_number, status, status_at, decision_outcome, decline_reason_code, event_source
from $event_fact_build
where application_id = 'LN-0000000042'
