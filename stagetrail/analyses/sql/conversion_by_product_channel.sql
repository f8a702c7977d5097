select
    ['product_channel', 'product', 'channel', 'total'][grouping(product_type, channel) + 1]
        as level,
    product_type, channel,
    count(*) as applications,
    count(underwriting_started_at) as reached_underwriting,
    count(first_decisioned_at) as reached_decision,
    count(funded_at) as funded,
    sum(requested_amount) filter (is_funded) as funded_amount,
    funded / nullif(applications, 0) as conversion
from $full_build
group by cube (product_type, channel)
