select * replace (lower(trim(product_type, ' ')) as product_type) from raw_products
