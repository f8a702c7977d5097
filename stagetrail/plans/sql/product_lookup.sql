select distinct on (lower(trim(p.product_type, ' ')))
    * replace (lower(trim(p.product_type, ' ')) as product_type)
from raw_products p
order by p.product_type
