"""Fuzzy matching that finds all strings within edit distance 1 without a cross join.

Two strings are one edit apart if they become equal after deleting one character from either of them, or the character
at the same position from both. Hashes of these deletion variants serve as join keys. Unlike a prefix or a phonetic
code, such a key is shared only by true neighbours, however common a name is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstead.operators.frames import union_by_name
from loadstead.sources.staging import materialize

# Sentinel position in a join key, meaning that no character was deleted from the reference string.
_WHOLE = 0


def _deletion_variants(forms: DataFrame) -> DataFrame:
    """Return one row per form and position (`place`, 1 to length + 1), with that character deleted in `rest`."""
    positions = forms.selectExpr(
        "form",
        "xxhash64(form) as id",
        "explode(sequence(1, length(form) + 1)) as place",
    )
    return positions.withColumn(
        "rest", F.expr("concat(left(form, place - 1), substr(form, place + 1))")
    )


def _find_one_edit_neighbours(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Pair each query form with every `reference` row whose form is at edit distance 1.

    The candidate join shuffles only hashes. Strings are compared afterwards, which also rules out hash collisions.
    """
    reference_keys = _deletion_variants(reference).selectExpr(
        "id as known_id", f"xxhash64(if(rest = form, {_WHOLE}, place), rest) as key"
    )
    # One key per edit type: the query has a substituted, missing or extra character at this position.
    query_keys = _deletion_variants(queries).selectExpr(
        "id as wanted_id",
        f"explode(array(xxhash64(place, rest), xxhash64(place, form), xxhash64({_WHOLE}, rest))) as key",
    )
    pairs = (
        query_keys.join(reference_keys.hint("merge"), "key")
        .select("wanted_id", "known_id")
        .distinct()
    )
    return (
        pairs.join(
            queries.selectExpr("form as wanted", "xxhash64(form) as wanted_id"),
            "wanted_id",
        )
        .join(reference.withColumn("known_id", F.xxhash64("form")), "known_id")
        .filter(F.levenshtein("wanted", "form", 1) == 1)
        .select("wanted", *reference.columns)
    )


def _count_near_owners(neighbours: DataFrame, owners: DataFrame) -> DataFrame:
    """Count the distinct owners across each query form's neighbours.

    The neighbour with the most owners contributes its precomputed count, and only the other neighbours' owners are
    expanded and anti-joined against it. This avoids repeating all owners of a common name for each misspelling.
    """
    ranked = neighbours.withColumn(
        "main",
        F.max(F.struct("candidates", "form")).over(Window.partitionBy("wanted")).form,
    )
    extra_counts = (
        ranked.filter("form != main")
        .select("wanted", "main", "form")
        .join(owners, "form")
        .join(owners.withColumnRenamed("form", "main"), ["main", "owner"], "left_anti")
        .groupBy("wanted")
        .agg(F.count_distinct("owner").alias("further"))
    )
    counts = ranked.filter("form = main").join(extra_counts, "wanted", "left")
    return counts.selectExpr(
        "wanted as form", "candidates + coalesce(further, 0) as candidates", "owner"
    )


def find_closest_owners(queries: DataFrame, owners: DataFrame) -> DataFrame:
    """Match each distinct `form` in `queries` against `owners`, which holds distinct (`form`, `owner`) pairs.

    Returns each matched form with its smallest `distance` (0 or 1), `candidates` (the number of distinct owners at
    that distance) and `owner` if unambiguous. Both inputs are read several times, so they should be materialized.
    """
    reference = owners.groupBy("form").agg(
        F.count("*").alias("candidates"), F.min("owner").alias("owner")
    )
    queries = queries.select("form").distinct()
    exact_matches = queries.join(reference, "form").withColumn("distance", F.lit(0))
    neighbours = materialize(
        _find_one_edit_neighbours(
            queries.join(reference, "form", "left_anti"), reference
        ),
        "neighbours",
    )
    matches = union_by_name(
        [
            exact_matches,
            _count_near_owners(neighbours, owners).withColumn("distance", F.lit(1)),
        ]
    )
    return matches.selectExpr(
        "form", "distance", "candidates", "if(candidates = 1, owner, null) as owner"
    )
