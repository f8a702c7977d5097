with tallies (model, lines) as (
    select 'fct_applications', [
        ('unique', 'application_id', 'error', count(distinct application_id) filter (copies > 1)),
        ('not_null', 'application_id', 'error', count(*) - count(application_id)),
        ('not_null', 'current_status', 'error', count(*) - count(current_status)),
        ('not_null', 'submitted_at', 'error', count(*) - count(submitted_at)),
        ('not_null', 'furthest_stage_reached', 'error', count(*) - count(furthest_stage_reached)),
        ('not_null', 'is_funded', 'error', count(*) - count(is_funded)),
        ('not_null', 'is_terminal', 'error', count(*) - count(is_terminal)),
        ('accepted_values', 'furthest_stage_reached', 'error',
            count(*) filter (furthest_stage_reached = 'UNKNOWN')),
        ('accepted_values', 'final_decision_outcome', 'error',
            count(*) filter (final_decision_outcome not in ('APPROVED', 'DECLINED'))),
        ('volume_anomaly', 'submitted_at', 'warn', (select count(*) from $volume_anomaly_days)),
        ('expression', 'hours_submitted_to_underwriting', 'warn',
            count(*) filter (hours_submitted_to_underwriting < 0)),
        ('expression', 'hours_underwriting_to_decision', 'warn',
            count(*) filter (hours_underwriting_to_decision < 0)),
        ('expression', 'hours_decision_to_funded', 'warn',
            count(*) filter (hours_decision_to_funded < 0)),
        ('expression', 'funded_declined', 'error', count(*) filter (is_funded and is_declined)),
        ('expression', 'declined_withdrawn', 'error',
            count(*) filter (is_declined and is_withdrawn)),
        ('singular', 'decline_without_reason', 'error',
            count(*) filter (is_declined and final_decline_reason_code is null))
    ] from (select *, count(*) over (partition by application_id) copies from $full_build)
    union all
    select 'fct_events', [
        ('unique', 'event_id', 'error', count(distinct event_id) filter (copies > 1)),
        ('not_null', 'event_id', 'error', count(*) - count(event_id)),
        ('not_null', 'application_id', 'error', count(*) - count(application_id)),
        ('not_null', 'event_sequence_number', 'error', count(*) - count(event_sequence_number))
    ] from (select *, count(*) over (partition by event_id) copies from $event_fact_build)
    union all
    select 'dim_products', [
        ('unique', 'product_type', 'error', count(distinct product_type) filter (copies > 1)),
        ('not_null', 'product_type', 'error', count(*) - count(product_type))
    ] from (
        select *, count(*) over (partition by product_type) copies from $product_dimension_build
    )
)
select * from $check_results
