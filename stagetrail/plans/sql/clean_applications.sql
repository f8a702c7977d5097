select * replace (
    lower(trim(product_type, ' ')) as product_type,
    lower(trim(channel, ' ')) as channel
)
from raw_applications
