with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha1(coalesce(html, '')) as payload_digest,
        max(page_id) over (partition by html) as last_id
    from pages
)
select page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 and page_id < last_id, 'revisit', 'response') as record_type,
    if(record_type = 'revisit', last_id, null) as refers_to
from payloads
