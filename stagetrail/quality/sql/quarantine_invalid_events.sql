select distinct event_id, e.application_id, concat_ws(
    ',',
    if(e.application_id is null, 'no_application', null),
    if(e.application_id is not null and a.application_id is null, 'unknown_application', null),
    if(status is null, 'no_status', null),
    if(status not in $known_statuses, 'bad_status', null),
    if(status_at is null, 'no_time', null),
    if(decision_outcome not in ('APPROVED', 'DECLINED'), 'bad_outcome', null)
) as failed_rules
from $clean_events e
left join raw_applications a on a.application_id = e.application_id
except
select event_id, application_id, '' from raw_status_events
