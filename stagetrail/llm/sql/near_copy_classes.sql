with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') for i in range(1, greatest(len(words) - 1, 2))]) as shingle
    from worded
    where len(words) > 0
),
sizes as (select doc_id, count(*) as n from shingles group by doc_id),
links as (
    select one, other
    from (
        select a.doc_id as one, b.doc_id as other, count(*) as shared
        from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id
        group by all
    )
    join sizes a on a.doc_id = one
    join sizes b on b.doc_id = other
    where 100 * shared >= 90 * (a.n + b.n - shared)
),
reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, links.other from reached join links on links.one = reached.other
)
select doc_id, coalesce(n, 0) as n_shingles, component_id,
    (select count(*) from links where one = doc_id) as n_links
from (select doc_id, min(other) as component_id from reached group by doc_id)
left join sizes using (doc_id)
