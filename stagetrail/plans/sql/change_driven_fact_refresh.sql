with arrivals as (
    select application_id from raw_applications where loaded_at >= '2025-06-01'
    union select application_id from raw_status_events where loaded_at >= '2025-06-01'
    union select application_id from application_corrections where corrected_at >= '2025-06-01'
),
raw_applications as (from $application_corrections_merge)
select
    application_id, product_type, product_name, channel, requested_amount,
    current_status, current_status_at, furthest_stage_reached, is_terminal,
    if(arrivals.application_id is null, 1, 2)::bigint as written_by_run
from $full_build
left join arrivals using (application_id)
