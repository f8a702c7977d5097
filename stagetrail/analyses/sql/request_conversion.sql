select
    attempts,
    count(*) as requests,
    count(*) filter (loans > 0) as funded_requests,
    count(*) filter (loans > 1) as funded_repeatedly,
    funded_requests / requests as conversion
from (
    select coalesce(family_size, 1) as attempts, count(*) filter (is_funded) as loans
    from $resubmission_chains join $full_build using (application_id)
    group by attempts, if(is_circular, application_id, root_application_id)
)
group by attempts
