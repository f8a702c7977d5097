with recursive links as materialized (
    select application_id, value ->> '$' as parent
    from $attribute_members
    where key = 'resubmits' and type = 'VARCHAR'
        and parent in (select application_id from raw_applications)
),
descent (application_id, root, depth) as (
    select application_id, application_id, 0::bigint
    from raw_applications anti join links using (application_id)
    union all
    select l.application_id, root, depth + 1
    from descent d join links l on parent = d.application_id
)
select
    application_id,
    root as root_application_id,
    depth,
    nullif(count(root) over (partition by root), 0) as family_size,
    root is null as is_circular
from raw_applications
left join descent using (application_id)
