with raw_applications as (
    select distinct on (application_id) *
    from $load_application_csv
    where application_id is not null
    order by line_id
),
raw_status_events as (
    select
        row_number() over (order by f[1] nulls first, line_id) as event_id,
        f[2] as application_id,
        f[3] as status,
        try_cast(f[4] as timestamp) as status_at,
        f[5] as decision_outcome,
        f[6] as decline_reason_code
    from $export_records
    where target_table = 'status_events' and loads
),
raw_products as (
    select distinct on (lower(trim(f[1], ' ')))
        f[1] as product_type, f[2] as product_name, f[3] as product_category
    from $export_records
    where target_table = 'products' and loads
    order by line_id
)
select * from $full_build
