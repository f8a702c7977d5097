select analysis, result_rows, coalesce(applications, 0)::bigint as applications
from (
    select 'funnel_conversion_rates', count(*), sum(submitted) from $funnel_conversion_rates
    union all
    select 'cycle_time_by_channel', count(*), sum(funded_applications) from $cycle_time_by_channel
    union all
    select 'decline_reasons_breakdown', count(*), sum(declined_applications)
    from $decline_reasons_breakdown
    union all
    select 'in_flight_applications', count(*), count(*) from $in_flight_applications
    union all
    select 'application_timeline_lookup', count(*), sign(count(*)) from $application_timeline_lookup
) reports (analysis, result_rows, applications)
