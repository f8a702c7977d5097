-- Grades the rows of `tallies`, which the including statement provides.
select
    model, line[1] as check_type, line[2] as subject, line[3] as severity,
    line[4]::bigint as failures,
    if(failures = 0, 'PASS', upper(severity)) as result
from (select model, unnest(lines) as line from tallies)
