select
    event_id, application_id, product_type, channel,
    e.* exclude (event_id, application_id, loaded_at),
    row_number() over history as event_sequence_number
from $clean_events e
left join $clean_applications a using (application_id)
window history as (partition by application_id order by status_at nulls last, event_id)
