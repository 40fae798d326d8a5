with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as vector
    from embeddings
    where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
scores as (
    select
        query.vec_id as query_id,
        candidate.vec_id,
        coalesce(list_sum(list_transform(list_zip(query.vector, candidate.vector), lambda p: p[1] * p[2])), 0) as score
    from vectors as query
    join vectors as candidate on candidate.vec_id != query.vec_id
    where query.vec_id % 50 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id,
    score::bigint as score
from scores
qualify rank <= 5
