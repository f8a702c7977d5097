-- Tenths of a percent are rounded in whole numbers, where a half is exact.
select
    count(*) as submitted,
    count(underwriting_started_at) as reached_underwriting,
    round(1000 * reached_underwriting / nullif(submitted, 0)) / 10 as pct_to_underwriting,
    count(first_decisioned_at) as reached_decision,
    round(1000 * reached_decision / nullif(reached_underwriting, 0)) / 10
        as pct_underwriting_to_decision,
    count(funded_at) as funded,
    round(1000 * funded / nullif(reached_decision, 0)) / 10 as pct_decision_to_funded,
    round(1000 * funded / nullif(submitted, 0)) / 10 as pct_overall_conversion
from $full_build
