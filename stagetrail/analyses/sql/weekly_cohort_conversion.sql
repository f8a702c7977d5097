select
    date_trunc('week', submitted_at)::date as cohort_week,
    count(*) as applications,
    count(*) filter (first_decisioned_at - interval 7 day <= submitted_at) as decided_7d,
    count(*) filter (funded_at - interval 7 day <= submitted_at) as funded_7d,
    count(*) filter (funded_at - interval 14 day <= submitted_at) as funded_14d,
    funded_14d / applications as conversion_14d,
    cohort_week + 21 <= '2025-07-01' as is_mature
from $full_build
where submitted_at is not null
group by cohort_week
