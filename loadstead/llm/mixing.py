"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents repeated `max_epochs` times and reshuffled every epoch. A document's virtual
finish time is its source's cumulative word count, including the document, divided by the source's weight. The queues
are merged by finish time and truncated at the budget. Every prefix of the mix therefore has the target proportions, and
when a small source is exhausted, the others split the remaining budget by weight. A queue stops at its source's target,
so each source ends within one of its own documents of that target, even if a very large document from another source
does not fit the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstead.functions.columns import quoted
from loadstead.llm.frames import (
    salted_left_join,
    stored,
    text_or_empty,
    deduplicate_by_id,
    with_running_sums,
    split_words,
)
from loadstead.operators.joins import lookup_join


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a source mix. Planning shuffles only per-document metadata, never the text."""

    corpus: DataFrame
    # doc_id, source, size, and the source's weight, source_size and target.
    sizes: DataFrame
    # One row per sampled copy of a document: doc_id, source, size, epoch, finish, and position (its word offset).
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the sampled corpus rows with all their columns, one row per sampled copy."""
        return self.corpus.join(self.schedule.select("doc_id"), "doc_id").select(
            *map(quoted, self.corpus.columns)
        )

    def report(self) -> DataFrame:
        """Return `sizes` with each document's sample count (`copies`) and total sampled words (`taken`)."""
        usage_df = self.schedule.groupBy("doc_id").agg(
            F.count("*").alias("copies"), F.sum("size").alias("taken")
        )
        return self.sizes.join(usage_df, "doc_id", "left").fillna(
            0, ["copies", "taken"]
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return a `weight` per `source`, assigned round-robin from `cycle` in code point order, nulls last."""
    ranked_df = with_running_sums(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], place=F.lit(1)
    )
    return ranked_df.select(
        "source",
        F.get(F.lit(list(cycle)), (F.col("place") - 1) % len(cycle)).alias("weight"),
    )


def _with_targets(
    sources: DataFrame, budget: int, total_weight: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: `level` words per unit of weight, capped at the source's capacity.

    Sources are exhausted in order of capacity per unit of weight. Treating any prefix of that order as exhausted gives
    a lower bound on the level, and the correct prefix gives the exact value.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    cumulative_df = with_running_sums(
        sources.filter(weight > 0),
        [capacity / weight, "source"],
        supplied=capacity,
        weighed=weight,
    )
    remaining_weight = F.greatest(total_weight - F.col("weighed") + weight, weight)
    level = (
        cumulative_df.agg(
            F.max((budget - F.col("supplied") + capacity) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * level)
    )


def _schedule_fair_queue(
    sizes: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    epochs = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    exploded_df = sizes.filter("size > 0 and weight > 0").select(
        "doc_id", "source", "size", "weight", "target", epochs
    )
    shuffled_df = exploded_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    queued_df = with_running_sums(
        shuffled_df, ["epoch", "draw", "doc_id"], per=["source"], served="size"
    )
    eligible_df = queued_df.filter("served - size < target")
    finish_times_df = stored(
        eligible_df.withColumn("finish", F.col("served") / F.col("weight")),
        "finish-times",
    )
    merged_df = with_running_sums(
        finish_times_df, ["finish", "draw", "doc_id", "epoch"], mixed="size"
    )
    position = (F.col("mixed") - F.col("size")).alias("position")
    return merged_df.filter(F.col("mixed") <= budget).select(
        "doc_id", "source", "size", "epoch", "finish", position
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of at most `budget` words (default: the corpus word count) from `doc_id`, `source` and `text`.

    `weights` has `source` and `weight` columns, and weights are summed per source. Null is treated as a regular source.
    Sources without a positive weight and null or blank texts are never sampled. Ties in finish time are broken by a
    random order derived only from the seed and ids, so results are deterministic. Documents are deduplicated with
    `deduplicate_by_id`. Other columns are preserved, and an empty corpus produces an empty mix.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    corpus = deduplicate_by_id(docs, prefer=["text", "source"])
    word_count = F.size(split_words(text_or_empty())).cast("bigint").alias("size")
    doc_sizes = stored(corpus.select("doc_id", "source", word_count), "sizes")

    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(
        lookup_join(source_sizes, source_weights, ["source"]).fillna(0.0, ["weight"]),
        "sources",
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = (total_size or 0) if budget is None else budget

    targets = _with_targets(sources, budget, total_weight or 0.0, max_epochs)
    sizes = stored(
        salted_left_join(doc_sizes, targets, ["source"], ["doc_id"]), "targets"
    )
    return Mix(corpus, sizes, _schedule_fair_queue(sizes, budget, max_epochs, seed))
