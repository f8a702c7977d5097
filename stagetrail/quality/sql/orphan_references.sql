select
    relation, missing_key,
    count(*) as child_rows,
    min(loaded_at) as first_loaded_at,
    max(loaded_at) as last_loaded_at
from (
    select 'event_to_application' as relation, application_id as missing_key, loaded_at
    from raw_status_events anti join raw_applications using (application_id)
    union all
    select 'application_to_product', product_type, loaded_at
    from $clean_applications anti join $product_lookup using (product_type)
)
where missing_key is not null
group by all
