select
    application_id, current_status, current_status_at,
    current_status_at + interval 14 day < '2025-07-01' as is_stale
from $funnel_stages_build
where coalesce(funded_at, withdrawn_at, expired_at) is null
    and final_decision_outcome is distinct from 'DECLINED'
