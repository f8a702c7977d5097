with tallies (model, lines) as (
    select 'int_occurrences', [
        ('not_null', 'application_id', 'error', count(*) - count(application_id)),
        ('not_null', 'status', 'error', count(*) - count(status)),
        ('not_null', 'occurrence_count', 'error', count(*) - count(occurrence_count)),
        ('singular', 'created_at_gap', 'warn', (select count(*) from $created_at_gap_check))
    ] from $status_occurrences
    union all
    select 'int_funnel_stages', [
        ('unique', 'application_id', 'error', count(distinct application_id) filter (copies > 1)),
        ('not_null', 'application_id', 'error', count(*) - count(application_id)),
        ('not_null', 'current_status', 'error', count(*) - count(current_status)),
        ('accepted_values', 'current_status', 'error',
            count(*) filter (current_status not in $known_statuses))
    ] from (select *, count(*) over (partition by application_id) copies from $funnel_stages_build)
)
select * from $check_results
