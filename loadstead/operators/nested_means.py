"""A hierarchical model of smoothed means over nested groups, such as board, client and ticket.

Each group's mean is shrunk towards its parent group's estimate, more strongly the fewer rows it has. Unseen values
therefore fall back to the nearest known group. The model is a table of counts and sums: fitting is one aggregation,
scoring is one join per level, and neither requires the groups to fit in memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.operators.joins import salted_lookup_join


def fit(
    df: DataFrame, levels: Sequence[str], targets: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count (`rows`) and per-target `sums` for every group in the rollup of `levels`.

    `depth` is the number of leading levels grouped by, starting at 0. Null is treated as a regular group value.
    """
    leaf_stats = df.groupBy(*levels).agg(
        F.count("*").alias("rows"),
        *[
            F.sum(target.cast("double")).alias(f"sum_{i}")
            for i, target in enumerate(targets.values())
        ],
    )
    sums = F.array(*[F.sum(f"sum_{i}") for i in range(len(targets))]).cast(
        "array<double>"
    )
    return leaf_stats.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("rows").alias("rows"),
        F.map_from_arrays(F.lit(list(targets)).cast("array<string>"), sums).alias(
            "sums"
        ),
    )


def with_group_stats(
    df: DataFrame, model: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Add `group_0`, `group_1`, ...: the `rows` and `sums` of the row's group at each depth, or null if unseen."""

    def get_stats(depth: int) -> DataFrame:
        at_depth = model.filter(F.col("depth") == depth)
        return at_depth.select(
            *levels[:depth], F.struct("rows", "sums").alias(f"group_{depth}")
        )

    joined = df
    for depth in range(1, len(levels) + 1):
        joined = salted_lookup_join(joined, get_stats(depth), levels[:depth], probed=df)
    return joined.withColumn("group_0", get_stats(0).scalar())


def estimate(
    target: Column | str, levels: Sequence[str], prior_weight: float
) -> Column:
    """Return the smoothed mean of `target` for a row from `with_group_stats`, or 0 if the model is empty.

    The parent group's estimate acts as a prior equivalent to `prior_weight` rows.
    """
    smoothed_mean = F.lit(0.0)
    for depth in range(len(levels) + 1):
        group = F.col(f"group_{depth}")
        group_sum = F.coalesce(F.try_element_at(group.sums, F.lit(target)), F.lit(0.0))
        smoothed_mean = (group_sum + prior_weight * smoothed_mean) / (
            F.coalesce(group.rows, F.lit(0)) + prior_weight
        )
    return smoothed_mean
