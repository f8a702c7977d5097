-- Each data line of the exports with its unquoted fields `f`, and whether it loads.
with split as (
    select
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') as is_sound,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            for field in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] as f
    from export_lines
    where line_no <> 1 and line_text <> ''
),
timed as (
    select
        *,
        case target_table when 'applications' then f[6] when 'status_events' then f[4] end as t,
        t is null or len(t) = 19 and strftime(try_cast(t as timestamp), '%Y-%m-%dT%H:%M:%S') = t
            as has_real_time
    from split
)
select line_id, target_table, file_name, f, (is_sound and has_real_time and case target_table
    when 'applications'
        then len(f) = 7 and regexp_full_match(f[5], '-?\d{1,15}(\.\d{1,3})?') is not false
    when 'status_events' then len(f) = 7
    when 'products'
        then len(f) = 6
        and regexp_full_match(f[4], '-?\d{1,18}') is not false
        and regexp_full_match(f[5], '-?\d{1,18}') is not false
        and (lower(f[6]) in ('true', 'false')) is not false
end) is true as loads
from timed
