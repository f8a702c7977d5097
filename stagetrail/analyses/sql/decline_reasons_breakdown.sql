with declines as (select final_decline_reason_code from $full_build where is_declined)
select
    final_decline_reason_code,
    count(*) as declined_applications,
    round(1000 * count(*) / (select count(*) from declines)) / 10 as pct_of_declines
from declines
group by final_decline_reason_code
