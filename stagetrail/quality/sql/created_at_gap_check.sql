select
    application_id, created_at,
    submitted_at as first_submitted_at,
    date_diff('minute', created_at, submitted_at) as gap_minutes
from $full_build
where gap_minutes not between -5 and 5
