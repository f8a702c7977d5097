select * replace (
    upper(trim(status, ' ')) as status,
    upper(nullif(trim(decision_outcome, ' '), '')) as decision_outcome,
    upper(nullif(trim(decline_reason_code, ' '), '')) as decline_reason_code
)
from raw_status_events
