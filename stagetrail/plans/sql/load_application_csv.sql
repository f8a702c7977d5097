select
    line_id,
    f[1] as application_id,
    f[2] as applicant_id,
    f[3] as product_type,
    f[4] as channel,
    try_cast(f[5] as decimal(18, 3)) as requested_amount,
    try_cast(f[6] as timestamp) as created_at,
    f[7] as attributes
from $export_records
where target_table = 'applications' and loads
