-- The top-level members, the last of each key, of the `documents` (id, body) that the including
-- statement provides. Texts that are no JSON object give no row; an empty object gives a null key.
select distinct on (d.id, m.key) d.id, m.key, m.type, m.value
from (
    select id, body::json as body from documents
    where case when json_valid(body) then json_type(body) = 'OBJECT' end
) d
left join lateral json_each(d.body) m on true
order by m.id desc
