with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
),
placed as (
    select doc_id, generate_subscripts(words, 1) as place, unnest(words) as word from split
),
windows as (
    select *, case when count(*) over ahead = 13 then string_agg(word, ' ') over ahead end as passage
    from placed
    window ahead as (partition by doc_id order by place rows between current row and 12 following)
),
judged as (
    select *, passage is not null and doc_id > min(doc_id) over (partition by passage) as repeats from windows
),
covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 12 preceding) as removed from judged
)
select
    doc_id,
    count(word) as n_words,
    count(word) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from split left join covered using (doc_id)
group by doc_id
