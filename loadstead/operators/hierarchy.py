"""Traversal of parent-child hierarchies of any depth, including cycles, by pointer doubling.

The input has one row per `node` with its `parent`, which is another node or null. Each iteration doubles the *stride*,
the number of levels traversed from every node, so a chain of depth d takes about log2(d) iterations. The state always
has one row per node: the transitive closure is never built.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstead.operators.frames import union_by_name
from loadstead.operators.joins import salted_lookup_join
from loadstead.sources.staging import materialize

# Few hierarchies are shallower than this, so convergence checks at smaller strides would be wasted.
FIRST_CHECK = 8


def _initial_state(nodes: DataFrame) -> DataFrame:
    """Build the traversal state at stride 1.

    `_jump` is the ancestor one stride up, or null if the chain ends sooner. Among the nodes visited before that
    ancestor, `top` is the last, `depth` is its distance and `_lowest` is the smallest.
    """
    state = nodes.selectExpr(
        "*", "parent as _jump", "node as top", "0 as depth", "node as _lowest"
    )
    return materialize(state, "hierarchy")


def _double_stride(state: DataFrame, stride: int) -> DataFrame:
    """Advance the traversal state to twice the current stride."""
    ancestors = state.select(
        F.col("node").alias("_jump"),
        F.struct("_jump", "top", "depth", "_lowest").alias("_ahead"),
    )
    advanced = salted_lookup_join(
        state.filter("_jump is not null"), ancestors, ["_jump"]
    ).withColumns(
        {
            "_jump": F.col("_ahead._jump"),
            "top": F.col("_ahead.top"),
            "depth": F.col("_ahead.depth") + stride,
            "_lowest": F.least("_lowest", "_ahead._lowest"),
        }
    )
    return union_by_name([state.filter("_jump is null"), advanced.drop("_ahead")])


def _double_stride_with_totals(
    state: DataFrame, stride: int, totals: Collection[str]
) -> DataFrame:
    """Double the stride and update `totals`, which cover each node and its descendants less than one stride below.

    In a cycle, the sums accumulate repeatedly and may overflow to null. Those values are not used.
    """
    sums = F.struct(*[F.try_sum(name).alias(name) for name in totals])
    descendant_sums = state.groupBy(F.col("_jump").alias("node")).agg(
        sums.alias("_below")
    )
    dtypes = dict(state.dtypes)
    updates = {
        name: F.expr(
            f"try_cast(try_add({name}, coalesce(_below.{name}, 0)) as {dtypes[name]})"
        )
        for name in totals
    }
    return (
        _double_stride(state, stride)
        .join(descendant_sums, "node", "left")
        .withColumns(updates)
        .drop("_below")
    )


def _only_cycles_remain(state: DataFrame, stride: int) -> bool:
    """Check for convergence: the set of k-th ancestors shrinks as k grows, until it contains only cycle nodes."""
    at_max_depth = state.filter(F.col("depth") == stride - 1)
    top_count, jump_count = at_max_depth.agg(
        F.count_distinct("top"), F.count_distinct("_jump")
    ).first()
    return top_count == jump_count


def _cycle_nodes(state: DataFrame) -> DataFrame:
    return state.join(
        state.select(F.col("_jump").alias("node")).distinct(), "node", "left_semi"
    )


def _cycle_labels_converged(state: DataFrame) -> bool:
    """Return whether all nodes in each cycle share a `_lowest` label, which holds once the stride spans the cycle."""
    cycle_nodes = _cycle_nodes(state)
    parents = cycle_nodes.select(F.col("node").alias("parent"), "_lowest")
    return cycle_nodes.join(parents, ["parent", "_lowest"], "left_anti").isEmpty()


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Add `status` ("rooted", "in_loop" or "below_loop") and, for rooted nodes, their root (`top`) and `depth`."""
    state, stride = _initial_state(nodes), 1
    while stride < FIRST_CHECK or not _only_cycles_remain(state, stride):
        state = materialize(_double_stride(state, stride), "hierarchy")
        stride = 2 * stride
    cycle_nodes = (
        state.select(F.col("_jump").alias("node"))
        .distinct()
        .withColumn("_in_loop", F.lit(True))
    )
    is_rooted = F.col("_jump").isNull()
    return state.join(cycle_nodes, "node", "left").select(
        *nodes.columns,
        F.when(is_rooted, "rooted")
        .when(F.col("_in_loop"), "in_loop")
        .otherwise("below_loop")
        .alias("status"),
        F.when(is_rooted, F.col("top")).alias("top"),
        F.when(is_rooted, F.col("depth")).alias("depth"),
    )


def roll_up_totals(nodes: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """For each `total: source` entry, add the sum of the source column over the node and all its descendants.

    Each node is counted once, even in a cycle. Nodes in a cycle all get the sum over the cycle and its descendants.
    """
    state = _initial_state(
        nodes.withColumns({total: F.col(source) for total, source in totals.items()})
    )
    stride = 1
    while stride < FIRST_CHECK or not (
        _only_cycles_remain(state, stride) and _cycle_labels_converged(state)
    ):
        state = materialize(
            _double_stride_with_totals(state, stride, totals), "hierarchy"
        )
        stride = 2 * stride

    cycle_nodes = _cycle_nodes(state).select("node", "_lowest")
    sums = [F.sum(source).alias(source) for source in totals.values()]
    sums_by_ancestor = state.groupBy(F.col("_jump").alias("node")).agg(*sums)
    cycle_sums = (
        sums_by_ancestor.join(cycle_nodes, "node")
        .groupBy("_lowest")
        .agg(F.struct(*sums).alias("_loop"))
    )
    dtypes = dict(nodes.dtypes)
    with_sums = salted_lookup_join(
        cycle_nodes, cycle_sums, ["_lowest"], probed=state
    ).drop("_lowest")
    return state.join(with_sums, "node", "left").select(
        *nodes.columns,
        *[
            F.coalesce(f"_loop.{source}", total).cast(dtypes[source]).alias(total)
            for total, source in totals.items()
        ],
    )
