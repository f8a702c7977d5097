with winners as (
    select distinct on (application_id) *
    from application_corrections
    order by corrected_at desc, correction_id desc
)
select * exclude (loaded_at), 'ORIGINAL' as origin
from raw_applications anti join winners using (application_id)
union all by name
select w.* exclude (corrected_at), if(a.application_id is null, 'INSERTED', 'UPDATED') as origin
from winners w left join raw_applications a using (application_id)
