select *, sum(funded_amount) over (partition by product_category order by funded_month)
    as cumulative_amount
from (
    select
        date_trunc('month', funded_at)::date as funded_month,
        product_category,
        count(*) as funded,
        count(*) - count(requested_amount) as missing_amounts,
        sum(coalesce(requested_amount, 0)) as funded_amount
    from $full_build
    where is_funded
    group by all
)
