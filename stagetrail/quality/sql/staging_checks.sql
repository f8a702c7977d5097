with a as (from $clean_applications),
e as (from $clean_events),
p as (from $product_dimension_build),
tallies (model, lines) as (
    select 'stg_applications', [
        ('unique', 'application_id', 'error',
            (select count(*) from (select 1 from a group by application_id having count(*) > 1))),
        ('not_null', 'application_id', 'error', count(*) - count(application_id)),
        ('not_null', 'applicant_id', 'error', count(*) - count(applicant_id)),
        ('not_null', 'product_type', 'error', count(*) - count(product_type)),
        ('not_null', 'channel', 'error', count(*) - count(channel)),
        ('not_null', 'created_at', 'error', count(*) - count(created_at)),
        ('relationships', 'product_type', 'error',
            (select count(product_type) from a anti join p using (product_type))),
        ('accepted_values', 'channel', 'error',
            count(*) filter (channel not in ('web', 'mobile', 'branch', 'partner'))),
        ('accepted_range', 'requested_amount', 'error', count(*) filter (requested_amount < 0))
    ] from a
    union all
    select 'stg_events', [
        ('unique', 'event_id', 'error', (select count(*) from $duplicate_event_ids)),
        ('not_null', 'event_id', 'error', count(*) - count(event_id)),
        ('not_null', 'application_id', 'error', count(*) - count(application_id)),
        ('not_null', 'status', 'error', count(*) - count(status)),
        ('not_null', 'status_at', 'error', count(*) - count(status_at)),
        ('relationships', 'application_id', 'error',
            (select count(application_id) from e anti join a using (application_id))),
        ('accepted_values', 'status', 'error', count(*) filter (status not in $known_statuses)),
        ('accepted_values', 'decision_outcome', 'error',
            count(*) filter (decision_outcome not in ('APPROVED', 'DECLINED'))),
        ('expression', 'decision_outcome', 'warn',
            count(*) filter (status = 'DECISIONED' and decision_outcome is null))
    ] from e
    union all
    select 'stg_products', [
        ('unique', 'product_type', 'error',
            (select count(*) from (select 1 from p group by product_type having count(*) > 1))),
        ('not_null', 'product_type', 'error', count(*) - count(product_type))
    ] from p
)
select * from $check_results
