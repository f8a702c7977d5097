select
    channel, age_days,
    count(*) as eligible,
    count(*) filter (funded_at <= submitted_at + to_days(age_days::int)) as funded,
    funded / eligible as funded_share
from $full_build
join generate_series(1, 30) t (age_days) on submitted_at + to_days(age_days::int) <= '2025-07-01'
group by channel, age_days
