"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstead.functions.columns import ColumnOrName
from loadstead.operators.balance import shuffle_partitions
from loadstead.operators.joins import lookup_join
from loadstead.sources.staging import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage, clean up its shuffle files, and read it back.

    Downstream stages then do not depend on executor-local disks, and chained shuffles need space for one at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", prefer: Sequence[str] = ("text",)
) -> DataFrame:
    """Return one row per id, for operators whose results reference rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `prefer` values is kept. If there are
    no duplicates, only the ids are shuffled.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return non_null_df
    preferred_row = F.max_by(
        F.struct("*"), F.struct(*prefer, F.xxhash64(F.to_json(F.struct("*"))))
    )
    return non_null_df.groupBy(key).agg(preferred_row.alias("_row")).select("_row.*")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per join key, using salting to handle skew. The join is null-safe.

    The salt is a hash of `salt_cols`. Lookup rows are replicated only for the salts that occur with their key, so a
    rare key needs one copy and a hot key is spread across all tasks, without having to identify hot keys up front.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(shuffle_partitions(df)))
    )
    salted_lookup_df = lookup_join(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys, "inner"
    )
    return lookup_join(salted_df, salted_lookup_df, [*keys, "_salt"]).drop("_salt")


def with_running_sums(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    per: Sequence[str] = (),
    **values: ColumnOrName,
) -> DataFrame:
    """Add a running sum column for each entry in `values`, grouped by `per` and including the current row.

    Rows are range-partitioned into blocks of similar size and summed within each block. Only the block totals are
    combined across blocks, so a single group can span the whole table. `order` must be unique within each group.
    """
    # Range boundaries are sampled, so materialize the blocks to give both reads below the same partitioning.
    blocks = stored(
        df.repartitionByRange(*per, *order).withColumn(
            "_block", F.spark_partition_id()
        ),
        "blocks",
    )
    keys = [*per, "_block"]
    prior_window = (
        Window.partitionBy(*per)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_totals = blocks.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = block_totals.select(
        *keys,
        *(F.sum(name).over(prior_window).alias(f"_before_{name}") for name in values),
    )
    running_sums = [
        (
            F.coalesce(f"_before_{name}", F.lit(0)) + F.sum(value).over(block_window)
        ).alias(name)
        for name, value in values.items()
    ]
    return lookup_join(blocks, offsets, keys).select(*df.columns, *running_sums)
