"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an *anchor* for each window of `min_words` words: the n-gram of
`seed_words` words with the minimum hash. Identical windows select the same anchor, so every repeat has one. Adjacent
windows usually share an anchor, so there are several times fewer anchors than words. The windows that selected an
anchor form its *context*. Documents are joined on their anchors, and each occurrence falls into one of three cases:

- An earlier document has the same context digest: the whole context matches, with no word comparison needed.
- The anchor has few distinct contexts: the occurrence is joined to the earlier ones, and each match is extended word by
  word in both directions.
- The anchor is a hot key, such as a boilerplate phrase: a self-join would produce too many pairs, so each occurrence is
  expanded into all the windows of its context, and identical windows are grouped.

Matches of at least `min_words` words are then merged into maximal repeated spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadstead.llm.chunks import ngram_hashes, map_chunks
from loadstead.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    salted_left_join,
    stored,
    text_or_empty,
    deduplicate_by_id,
    split_words,
)
from loadstead.operators.frames import union_by_name

# Occurrence states: unresolved, whole context is a duplicate, or anchor is a hot key with many contexts.
_OPEN, _REPEATED, _CROWDED = 0, 1, 2

# A context has `length` words, `lead` of them before the anchor. `starts` lists its word offsets in the document.
_OCCURRENCE_SCHEMA = "anchor bigint, context bigint, doc_id bigint, starts array<int>, lead int, length int, state int"
_ROWS_PER_BATCH = 2**16


def _winnow(
    chunk: pa.RecordBatch, min_words: int, seed_words: int
) -> dict[str, np.ndarray] | None:
    texts = chunk["text"].to_pylist()
    hashes_per_doc = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    word_counts = np.fromiter(map(len, hashes_per_doc), np.int64)
    if word_counts.max() < min_words:
        return None
    word_hashes = np.concatenate(hashes_per_doc)
    row_idx = np.repeat(np.arange(len(texts)), word_counts)
    seed_hashes = ngram_hashes(word_hashes, seed_words)
    window_hashes = ngram_hashes(word_hashes, min_words)
    starts = np.flatnonzero(row_idx[: len(window_hashes)] == row_idx[min_words - 1 :])
    min_positions = (
        starts
        + sliding_window_view(seed_hashes, min_words - seed_words + 1).argmin(axis=1)[
            starts
        ]
    )
    run_starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
    context_start = starts[run_starts]
    anchor_pos = min_positions[run_starts]
    return {
        "anchor": seed_hashes[anchor_pos].view(np.int64),
        "context": np.add.reduceat(window_hashes[starts], run_starts).view(np.int64),
        "doc_id": chunk["doc_id"].to_numpy()[row_idx[context_start]],
        "start": (
            context_start
            - (np.cumsum(word_counts) - word_counts)[row_idx[context_start]]
        ).astype(np.int32),
        "lead": (anchor_pos - context_start).astype(np.int32),
        "length": (np.diff(run_starts, append=len(starts)) + min_words - 1).astype(
            np.int32
        ),
    }


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    return np.append(
        True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
    )


def _preaggregate_pool(
    occurrences: dict[str, np.ndarray], max_partners: int
) -> pa.RecordBatch:
    """Pre-aggregate one pool map-side, so that it shuffles at most `max_partners` rows per anchor.

    Repeats of a context within a document collapse into one row. Resolved rows use the document id as their shuffle key
    instead of the anchor. One row per hot anchor keeps its key, to propagate the state to occurrences in other pools.
    """
    keys = [occurrences[name] for name in ("anchor", "context", "doc_id")]
    order = np.lexsort(keys[::-1])
    run_starts = np.flatnonzero(_is_run_start(*(values[order] for values in keys)))
    anchor, context, doc_id = (values[order[run_starts]] for values in keys)

    is_new_anchor = _is_run_start(anchor)
    is_new_context = _is_run_start(anchor, context)
    is_repeated = doc_id > doc_id[is_new_context][np.cumsum(is_new_context) - 1]
    anchor_group = np.cumsum(is_new_anchor) - 1
    is_hot = np.bincount(anchor_group, ~is_repeated)[anchor_group] > max_partners
    is_resolved = is_repeated | (is_hot & ~is_new_anchor)
    return pa.record_batch(
        {
            "anchor": np.where(is_resolved, doc_id, anchor),
            "context": np.where(is_resolved, 0, context),
            "doc_id": doc_id,
            "starts": pa.ListArray.from_arrays(
                np.append(run_starts, len(order)), occurrences["start"][order]
            ),
            "lead": occurrences["lead"][order[run_starts]],
            "length": occurrences["length"][order[run_starts]],
            "state": np.select(
                [is_repeated, is_hot], [_REPEATED, _CROWDED], _OPEN
            ).astype(np.int32),
        }
    )


def _iter_pools(
    batches: Iterator[dict[str, np.ndarray]], pool_rows: int
) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate consecutive occurrence batches into pools of at least `pool_rows` rows. The last may be smaller."""
    for first_batch in batches:
        pool, n_rows = [first_batch], len(first_batch["anchor"])
        while n_rows < pool_rows and (batch := next(batches, None)):
            pool.append(batch)
            n_rows += len(batch["anchor"])
        yield {
            name: np.concatenate([batch.pop(name) for batch in pool])
            for name in list(first_batch)
        }


def anchor_occurrences(
    min_words: int,
    seed_words: int,
    max_partners: int,
    pool_rows: int,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's anchor occurrences, at most `max_partners` rows per anchor for each pool of `pool_rows`."""
    winnowed = (_winnow(chunk, min_words, seed_words) for chunk in chunks)
    for pool in _iter_pools(filter(None, winnowed), pool_rows):
        yield from pa.table(_preaggregate_pool(pool, max_partners)).to_batches(
            _ROWS_PER_BATCH
        )


def _find_shared_occurrences(occurrences: DataFrame, max_partners: int) -> DataFrame:
    """Repartition occurrences by anchor, resolve their `state`, and drop those not shared with another document."""
    context_window = Window.partitionBy("anchor", "context")
    anchor_window = Window.partitionBy("anchor")
    is_repeated = (F.col("state") == _REPEATED) | (
        F.col("doc_id") > F.min("doc_id").over(context_window)
    )
    flagged = occurrences.repartition("anchor").withColumn(
        "open_id", F.when(~is_repeated, F.col("doc_id"))
    )
    state = (
        F.when(F.col("open_id").isNull(), _REPEATED)
        .when(F.max("state").over(anchor_window) == _CROWDED, _CROWDED)
        .when(F.count("open_id").over(anchor_window) > max_partners, _CROWDED)
        .when(
            F.min("open_id").over(anchor_window) < F.max("open_id").over(anchor_window),
            _OPEN,
        )
    )
    classified = flagged.withColumn("state", state).filter("state is not null")
    anchor = F.when(F.col("state") == _OPEN, F.col("anchor")).alias("anchor")
    return classified.select(anchor, "doc_id", "starts", "lead", "length", "state")


def _with_contexts(seeds: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add each seed's `context` as space-separated words. Each document is split only once for all its seeds."""
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "starts", "lead", "length", "state")).alias(
            "seeds"
        )
    )
    tokenized = corpus.join(seeds_by_doc, "doc_id").select(
        "doc_id", "seeds", split_words(F.col("text")).alias("words")
    )

    def with_context(seed: Column) -> Column:
        return seed.withField(
            "context",
            F.array_join(F.slice("words", seed["starts"][0] + 1, seed["length"]), " "),
        )

    return tokenized.select("doc_id", F.inline(F.transform("seeds", with_context)))


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _extend_pairs(seeds: DataFrame) -> DataFrame:
    """Join each seed to seeds with the same anchor in earlier documents, and extend each match in both directions."""

    def get_left_context(side: str) -> Column:
        return F.reverse(
            F.slice(F.split(f"{side}.context", " "), 1, F.col(f"{side}.lead"))
        )

    def get_right_context(side: str) -> Column:
        return F.slice(
            F.split(f"{side}.context", " "),
            F.col(f"{side}.lead") + 1,
            F.col(f"{side}.length"),
        )

    join_condition = F.expr(
        "later.anchor = earlier.anchor and later.doc_id > earlier.doc_id"
    )
    anchor_pos = F.col("later.lead")
    return (
        seeds.alias("later")
        .join(seeds.alias("earlier"), join_condition)
        .select(
            "later.doc_id",
            "later.starts",
            (
                anchor_pos
                - _common_prefix_length(
                    get_left_context("later"), get_left_context("earlier")
                )
            ).alias("start"),
            (
                anchor_pos
                + _common_prefix_length(
                    get_right_context("later"), get_right_context("earlier")
                )
            ).alias("end"),
        )
    )


def _extend_groups(seeds: DataFrame, min_words: int) -> DataFrame:
    """Find `min_words`-word windows shared with a seed in an earlier document, grouping to avoid a pairwise join."""
    offsets = F.sequence(F.lit(0), F.col("length") - min_words)
    digests = F.transform(
        offsets,
        lambda i: F.unhex(F.md5(F.array_join(F.slice("words", i + 1, min_words), " "))),
    )
    tokenized = seeds.withColumn("words", F.split("context", " "))
    extensions = stored(
        tokenized.select(
            "doc_id", "starts", F.posexplode(digests).alias("start", "digest")
        ),
        "extensions",
    )
    id_ranges = extensions.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    matched = salted_left_join(
        extensions, id_ranges.filter("first_id < last_id"), ["digest"], ["doc_id"]
    )
    return matched.filter("doc_id > first_id").selectExpr(
        "doc_id", "starts", "start", f"start + {min_words} as end"
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Convert context-relative match offsets to document offsets, and merge overlapping or adjacent spans."""
    spans = matches.withColumn("at", F.explode("starts")).selectExpr(
        "doc_id", "at + start as start", "at + end as end"
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
    )
    islands = flagged.withColumn("chain", F.count_if("opens").over(doc_window))
    return islands.groupBy("doc_id", "chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 13,
    seed_words: int = 5,
    max_partners: int = 8,
    pool_rows: int = 2**19,
) -> DataFrame:
    """Remove every sequence of `min_words` consecutive words that also appears in a document with a smaller id.

    Returns `doc_id`, the remaining `text`, `n_words` (before removal), `n_removed` and `repeats`, the maximal removed
    spans as word offsets `start` and `end` (zero-based, end exclusive). Words are removed with their trailing
    whitespace. Repeats are detected against the original input, and those within a single document are kept.
    `seed_words`, `max_partners` (the maximum contexts per anchor to compare pairwise) and `pool_rows` (the number of
    occurrences pre-aggregated together before the shuffle) affect performance only. Null text is treated as empty.
    Ids are deduplicated with `deduplicate_by_id`, other columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= seed_words <= min_words or max_partners < 1:
        raise ValueError(
            "a seed has between 1 and min_words words, and max_partners must be positive"
        )
    corpus = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    find_anchors = partial(
        anchor_occurrences, min_words, seed_words, max_partners, pool_rows
    )
    occurrences = map_chunks(corpus, find_anchors, _OCCURRENCE_SCHEMA)
    shared = stored(
        _find_shared_occurrences(occurrences, max_partners), "shared-anchors"
    )
    seeds = stored(
        _with_contexts(shared.filter(F.col("state") != _REPEATED), corpus), "seeds"
    )
    matches = union_by_name(
        [
            shared.filter(F.col("state") == _REPEATED).selectExpr(
                "doc_id", "starts", "0 as start", "length as end"
            ),
            _extend_pairs(seeds.filter(F.col("state") == _OPEN)).filter(
                F.col("end") - F.col("start") >= min_words
            ),
            _extend_groups(seeds.filter(F.col("state") == _CROWDED), min_words),
        ]
    )
    spans = (
        _merge_overlapping_matches(matches)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    )

    words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    ).alias("pieces")
    tokenized = corpus.join(stored(spans, "repeats"), "doc_id", "left").select(
        "doc_id", "text", words, F.coalesce("cuts", F.array()).alias("repeats")
    )
    retained_starts = F.array_prepend("repeats.end", 0)
    retained_ends = F.array_append("repeats.start", F.size("pieces"))
    retained = F.zip_with(
        retained_starts,
        retained_ends,
        lambda start, end: F.slice("pieces", start + 1, end - start),
    )
    n_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return tokenized.select(
        "doc_id",
        F.when(F.size("repeats") == 0, F.col("text"))
        .otherwise(F.array_join(F.flatten(retained), ""))
        .alias("text"),
        F.size("pieces").cast("bigint").alias("n_words"),
        n_removed.cast("bigint").alias("n_removed"),
        "repeats",
    )
