with offers as (
    select application_id, min(status_at) as offer_presented_at
    from $clean_events
    where status = 'OFFER_PRESENTED'
    group by all
)
select
    application_id,
    offer_presented_at,
    if(
        offer_presented_at is null or furthest_stage_reached in ('DECISIONED', 'FUNDED'),
        furthest_stage_reached,
        'OFFER_PRESENTED'
    ) as furthest_stage_reached,
    date_diff('hour', underwriting_started_at, offer_presented_at) as hours_underwriting_to_offer,
    date_diff('hour', offer_presented_at, first_decisioned_at) as hours_offer_to_decision
from $full_build f
left join offers using (application_id)
