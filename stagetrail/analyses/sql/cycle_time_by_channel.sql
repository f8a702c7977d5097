select
    channel,
    count(*) as funded_applications,
    round(avg(10 * hours_submitted_to_funded)) / 10 as avg_hours_submitted_to_funded,
    quantile_cont(hours_submitted_to_funded, 0.5) as median_hours_submitted_to_funded,
    round(avg(10 * hours_underwriting_to_decision)) / 10 as avg_hours_underwriting_to_decision
from $full_build
where funded_at is not null
group by all
