"""Deduplication and change detection for versioned records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstead.functions.columns import ColumnOrName, quoted


def _get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`.

    Spark plans this filter as a window group limit that also runs before the shuffle. A hot key therefore shuffles
    one row per input partition, and columns that the caller does not use are pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last."""
    return _get_first_row_per_key(df, keys, map(F.desc, order_by))


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, sorting by `order_by` ascending with nulls first."""
    return _get_first_row_per_key(df, keys, order_by)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming its rows are identical. Much faster than `dropDuplicates` on wide string rows."""
    return _get_first_row_per_key(df, keys, keys[:1])


def detect_changes(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each version of a record with the previous one. `df` has one row per key and timestamp.

    Returns the key, the timestamp, `previous_<time_col>` and `changes`, an array with the `column_name`, `old_value`
    and `new_value` (as strings) of each changed column. The first version of each key produces no row.
    """
    values_sql = f"array({', '.join(f'cast({quoted(name)} as string)' for name in columns)}) as _texts"
    previous = F.lag(F.struct(time_col, "_texts")).over(
        Window.partitionBy(key).orderBy(time_col)
    )
    pairs = (
        df.selectExpr(key, time_col, values_sql)
        .withColumn("_previous", previous)
        .filter("_previous is not null")
    )
    comparisons = F.arrays_zip(
        F.lit(list(columns)).alias("column_name"),
        F.col("_previous._texts").alias("old_value"),
        F.col("_texts").alias("new_value"),
    )
    changes = F.filter(
        comparisons, lambda entry: ~entry.old_value.eqNullSafe(entry.new_value)
    )
    return pairs.select(
        key,
        time_col,
        F.col("_previous")[time_col].alias(f"previous_{time_col}"),
        changes.alias("changes"),
    )
