with fact as (from $full_build)
select distinct on (d.application_id)
    d.application_id,
    d.applicant_id,
    d.final_decision_at as declined_at,
    n.application_id as next_application_id,
    n.created_at::date - d.final_decision_at::date as days_to_next,
    n.is_funded as next_funded
from (from fact where is_declined) d
left join fact n
    on n.applicant_id = d.applicant_id
    and n.application_id <> d.application_id
    and n.created_at > d.final_decision_at
order by n.created_at, n.application_id
