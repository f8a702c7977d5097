select
    application_id, applicant_id, channel, current_status, current_status_at,
    requested_amount, is_stale
from $full_build
where not is_terminal
