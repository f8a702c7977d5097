select application_id, finding, product_type, requested_amount
from $clean_applications a
left join $product_lookup p using (product_type), lateral (values
    ('negative_amount', requested_amount < 0),
    ('below_minimum', requested_amount < min_amount),
    ('above_maximum', requested_amount > max_amount),
    ('inactive_product', is_active = false)
) findings (finding, applies)
where applies
