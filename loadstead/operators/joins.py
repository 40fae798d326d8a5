"""Skew-tolerant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstead.functions.columns import quoted
from loadstead.operators import bloom
from loadstead.operators.balance import SALT, HotKeys, input_bytes
from loadstead.operators.frames import union_by_name
from loadstead.session import run_concurrently

# Minimum history size at which prefiltering to the few rows that match a batch pays off.
LONG_HISTORY_BYTES = 2**28
# Maximum number of keys to broadcast. A key is a few ids or one fingerprint, so this is about 100 MB in total.
BROADCAST_KEYS = 1_000_000
# Maximum number of Bloom filter blocks to broadcast: about 50 MB, enough for roughly 40 million keys.
BROADCAST_BLOCKS = 1_000_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one or a few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from a shuffle. A
    lookup table has usually just been grouped by its keys, so a plain join would reuse that partitioning and leave
    the hot key in one task. Null-safe equality partitions by different expressions, which keeps the split possible.
    Spark decides whether to broadcast the lookup table based on its size.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " and ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    joined = rows.join(
        lookup.withColumnsRenamed(aliases),
        condition if also is None else condition & also,
        how,
    )
    return joined.drop(*aliases.values())


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
    probed: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join`, salting hot keys whose rows may be too repetitive for AQE to detect skew. See `balance`.

    Detecting hot keys takes an extra scan of `rows`. If that is expensive, pass their source table as `probed`.
    """
    hot_keys = HotKeys.of_rows(rows if probed is None else probed, keys)
    return hot_key_lookup_join(rows, lookup, hot_keys, how, also)


def hot_key_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Run a `lookup_join`, salting the given hot keys."""
    if not hot_keys:
        return lookup_join(rows, lookup, hot_keys.keys, how, also)
    return lookup_join(
        *hot_keys.salted(rows, lookup), [*hot_keys.keys, SALT], how, also
    ).drop(SALT)


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in `other`. Null keys never match, and either side may be skewed."""
    return salted_lookup_join(
        rows, other.select(*keys).dropna().distinct(), keys, "left_anti"
    )


def prefilter_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the history rows whose keys occur in the batch, in preparation for a join.

    A large history is filtered during the scan, so few unmatched rows are shuffled. This uses a broadcast semi join
    for a small batch and a Bloom filter of bounded size for a large one.
    """
    if input_bytes(history) < LONG_HISTORY_BYTES:
        return history
    batch_count = batch.count()
    if batch_count <= BROADCAST_KEYS:
        return history.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi")
    key_hash = F.xxhash64(*keys).alias("_key")
    num_blocks = min(bloom.required_blocks(batch_count), BROADCAST_BLOCKS)
    bloom_df = F.broadcast(
        bloom.build_filter(batch.select(key_hash), "_key", num_blocks)
    )
    probed = bloom.probe_filter(
        history.select("*", key_hash), "_key", bloom_df, num_blocks, "_maybe"
    )
    return probed.filter("_maybe").drop("_key", "_maybe")


def _find_hot_keys_per_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[HotKeys]:
    return run_concurrently(
        left.sparkSession, lambda df: HotKeys.of_rows(df, keys), [left, right]
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    salt_cols = []
    if left_hot_keys:
        left, right = left_hot_keys.salted(left, right, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = right_hot_keys.salted(right, left, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*left_hot_keys.keys, *salt_cols], how).drop(*salt_cols)


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner join, salting hot keys on either side."""
    return _salted_join(left, right, *_find_hot_keys_per_side(left, right, keys))


def left_join(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left outer join, salting hot keys on either side.

    A parent whose children are salted may have no match for some salt values. Since it is known to have children,
    the resulting null-padded rows are dropped.
    """
    children = children.dropna(subset=list(keys)).withColumn("_is_child", F.lit(True))
    parent_hot_keys, child_hot_keys = _find_hot_keys_per_side(parents, children, keys)
    joined = _salted_join(parents, children, parent_hot_keys, child_hot_keys, "left")
    return joined.filter(
        F.col("_is_child").isNotNull() | (child_hot_keys.salts() == 1)
    ).drop("_is_child")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """Join each fact to the latest version of its key dated on or before the fact's `day`.

    `versions` has one row per key and day. Facts without a matching version get nulls. Only each key's distinct days
    are sorted, never its facts, and each fact is compared with at most one version. `facts` is read several times,
    so it should be materialized.
    """
    value_cols = [name for name in versions.columns if name not in (key, day)]
    timeline = union_by_name(
        [
            versions.select(key, day, F.struct(*value_cols).alias("_version")),
            facts.select(key, day).distinct(),
        ]
    ).dropna(subset=[key, day])
    is_fact = F.col("_version").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(day, is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = timeline.select(
        key,
        day,
        is_fact.alias("_asked"),
        F.last("_version", ignorenulls=True).over(window).alias("_version"),
    )
    return salted_lookup_join(
        facts,
        effective_versions.filter("_asked").select(key, day, "_version.*"),
        [key, day],
    )
