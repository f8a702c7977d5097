select application_id, step, started_at, ended_at, date_diff('hour', started_at, ended_at) as hours
from $full_build, lateral (values
    ('submitted_to_underwriting', submitted_at, underwriting_started_at),
    ('underwriting_to_decision', underwriting_started_at, first_decisioned_at),
    ('decision_to_funded', final_decision_at, funded_at)
) steps (step, started_at, ended_at)
where hours < 0
