with members as (
    select product_type, application_id, key, type
    from $attribute_members join $clean_applications using (application_id)
)
select
    product_type,
    key as attribute_key,
    count(*) as applications,
    count(*) filter (type = 'NULL') as null_values,
    count(*) / (
        select count(distinct application_id) from members o
        where o.product_type is not distinct from m.product_type
    ) as share
from members m
where key is not null
group by product_type, key
