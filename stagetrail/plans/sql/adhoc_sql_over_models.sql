with a as (from $clean_applications),
built as (from a where loaded_at < '2025-06-01'),
model_rows (model, product_type, channel) as (
    select 'staged application', product_type, channel from a
    union all select 'published application', product_type, channel from built
    union all select 'staged event', product_type, channel
        from raw_status_events left join a using (application_id)
    union all select 'published event', product_type, channel
        from raw_status_events e left join built using (application_id)
        where e.loaded_at < '2025-06-01'
)
select
    product_type, channel,
    exists (from $product_dimension_build p where p.product_type = r.product_type) as known_product,
    count(*) filter (model = 'staged application') as staged_applications,
    count(*) filter (model = 'published application') as published_applications,
    count(*) filter (model = 'staged event') as staged_events,
    count(*) filter (model = 'published event') as published_events
from model_rows r
group by product_type, channel
