select
    l.target_table,
    l.file_name,
    count(*) filter (loads) as loaded_rows,
    count(*) filter (not loads) as rejected_rows,
    coalesce(sum(len(f) - list_count(f)) filter (loads), 0)::bigint as null_fields
from export_lines l
left join $export_records r using (line_id)
group by all
