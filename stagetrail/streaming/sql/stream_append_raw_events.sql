with documents as (select message_id as id, payload as body from status_messages),
bodies as (
    select id, map(list(key), list(value ->> '$')) as body
    from $json_members
    where key in (
        'event_id', 'application_id', 'status', 'status_at',
        'decision_outcome', 'decline_reason_code', 'event_source'
    )
    group by id
    having bool_and(type in ('VARCHAR', 'NULL'))
)
select
    message_id,
    body['event_id'] as event_id,
    body['application_id'] as application_id,
    body['status'] as status,
    try_cast(body['status_at'] as timestamp) as status_at,
    body['decision_outcome'] as decision_outcome,
    body['decline_reason_code'] as decline_reason_code,
    body['event_source'] as event_source,
    published_at as loaded_at
from status_messages
join bodies on id = message_id
where event_id <> '' and (
    body['status_at'] is null
    or strftime(status_at, '%Y-%m-%dT%H:%M:%S')
        = regexp_extract(body['status_at'], '^(.{19})(\.\d{1,6})?$', 1)
)
