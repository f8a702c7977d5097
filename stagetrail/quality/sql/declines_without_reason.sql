select application_id, applicant_id, channel, final_decision_at, decision_count
from $full_build
where is_declined and final_decline_reason_code is null
