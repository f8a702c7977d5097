with members as (from $attribute_members),
documents as (select application_id as id, value::text as body from members where key = 'referrer'),
referrers as (
    select id, value ->> '$' as code from $json_members where key = 'code' and type = 'VARCHAR'
)
select
    application_id,
    count(m.application_id) > 0 as is_json_object,
    max(value ->> '$') filter (key = 'collateral_type' and type = 'VARCHAR') as collateral_type,
    max(try_cast(value::text as bigint))
        filter (key = 'bureau_score' and type in ('BIGINT', 'UBIGINT')) as bureau_score,
    max(code) as referrer_code
from raw_applications
left join members m using (application_id)
left join referrers on id = application_id
group by application_id
