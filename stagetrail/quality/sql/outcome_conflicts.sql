select application_id, rule_name, final_decision_outcome
from $full_build, lateral (values
    ('funded_declined', is_funded and is_declined),
    ('declined_withdrawn', is_withdrawn and is_declined),
    ('funded_unapproved',
        is_funded and coalesce(final_decision_outcome, '') not in ('APPROVED', 'DECLINED'))
) rules (rule_name, is_broken)
where is_broken
