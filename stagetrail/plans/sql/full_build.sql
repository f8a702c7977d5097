select
    application_id, applicant_id, product_type, product_name, product_category,
    channel, requested_amount, created_at,
    s.* exclude (application_id),
    funded_at is not null as is_funded,
    final_decision_outcome = 'DECLINED' as is_declined,
    withdrawn_at is not null as is_withdrawn,
    expired_at is not null as is_expired,
    (decision_count > 1) is true as was_redecisioned,
    coalesce(
        if(is_funded, 'FUNDED', null),
        if(first_decisioned_at is null, null, 'DECISIONED'),
        if(underwriting_started_at is null, null, 'UNDERWRITING'),
        if(submitted_at is null, 'UNKNOWN', 'SUBMITTED')
    ) as furthest_stage_reached,
    (is_funded or is_withdrawn or is_expired or is_declined) is true as is_terminal,
    date_diff('hour', submitted_at, underwriting_started_at) as hours_submitted_to_underwriting,
    date_diff('hour', underwriting_started_at, first_decisioned_at)
        as hours_underwriting_to_decision,
    date_diff('hour', final_decision_at, funded_at) as hours_decision_to_funded,
    date_diff('hour', submitted_at, funded_at) as hours_submitted_to_funded,
    if(is_terminal, false, current_status_at + interval 14 day < '2025-07-01') as is_stale
from $clean_applications a
left join $funnel_stages_build s using (application_id)
left join $product_lookup p using (product_type)
