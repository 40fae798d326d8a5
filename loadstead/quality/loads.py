"""Delta load audits: per-run metrics, fingerprint collisions, source reconciliation and column churn."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.functions.clock import local_day
from loadstead.functions.fingerprint import plain_fingerprint, row_shape
from loadstead.operators.extracts import latest_extract
from loadstead.operators.frames import create_small_df, union_by_name
from loadstead.operators.versions import detect_changes
from loadstead.plans.delta_loads import MEMBER_LOAD
from loadstead.schemas import DELTA_SOURCES, EXTRACTED_AT, INSERT_DATE, MEMBER_LIST
from loadstead.sources.raw import read_raw
from loadstead.sources.store import Store


def _read_delta_sources(
    spark: SparkSession, source: str, **derived: Callable[[Sequence[str]], Column]
) -> DataFrame:
    """Union all delta load sources, selecting `source_table`, `extracted_at` and the `derived` columns."""
    return union_by_name(
        read_raw(spark, source, table).select(
            F.lit(table.name).alias("source_table"),
            EXTRACTED_AT,
            *[derive(table.columns).alias(name) for name, derive in derived.items()],
        )
        for table in DELTA_SOURCES
    )


def fingerprint_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find fingerprints shared by distinct rows because of a skipped null or a delimiter inside a value."""
    variants_df = (
        _read_delta_sources(
            spark, source, fingerprint=plain_fingerprint, shape=row_shape
        )
        .groupBy("source_table", "fingerprint", "shape")
        .agg(
            F.count("*").alias("rows"),
            F.min(EXTRACTED_AT).alias("first"),
            F.max(EXTRACTED_AT).alias("last"),
        )
    )
    return (
        variants_df.groupBy("source_table", "fingerprint")
        .agg(
            F.count("*").alias("variant_count"),
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .filter("variant_count > 1")
    )


def load_run_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the source rows, appended rows, appended duplicates and skipped rows for each run of each delta load."""
    counts_df = (
        _read_delta_sources(
            spark, source, digest=lambda columns: F.unhex(plain_fingerprint(columns))
        )
        .groupBy("source_table", "digest", EXTRACTED_AT)
        .count()
    )
    first_seen = F.min(EXTRACTED_AT).over(Window.partitionBy("digest", "source_table"))
    runs_df = (
        counts_df.withColumn(
            "appended",
            F.when(F.col(EXTRACTED_AT) == first_seen, F.col("count")).otherwise(0),
        )
        .groupBy("source_table", EXTRACTED_AT)
        .agg(
            F.sum("count").alias("source_rows"),
            F.sum("appended").alias("appended_rows"),
            F.count_if(F.col("appended") > 0).alias("new_fingerprints"),
        )
    )
    return runs_df.select(
        "source_table",
        EXTRACTED_AT,
        local_day(EXTRACTED_AT).alias("run_day"),
        "source_rows",
        "appended_rows",
        F.expr("appended_rows - new_fingerprints").alias("repeated_rows"),
        F.expr("source_rows - appended_rows").alias("skipped_rows"),
        F.sum("appended_rows")
        .over(Window.partitionBy("source_table").orderBy(EXTRACTED_AT))
        .alias("target_rows"),
    )


def reconcile(stored_df: DataFrame, extract_df: DataFrame, key: str) -> DataFrame:
    """Compare each key's most recently stored rows with its rows in an extract, as sets of whole rows.

    `status` is "deleted" if the key is not in the extract, "missing" if not in the target, else "in_sync" or "stale".
    """
    signature = [
        F.unhex(plain_fingerprint(extract_df.columns)).alias("digest"),
        row_shape(extract_df.columns).alias("shape"),
    ]
    variants_df = (
        union_by_name(
            [
                stored_df.select(key, *signature, INSERT_DATE),
                extract_df.select(key, *signature),
            ]
        )
        .groupBy(key, "digest", "shape")
        .agg(
            F.count(INSERT_DATE).alias("copies"),
            F.max(INSERT_DATE).alias("stored_at"),
            F.bool_or(F.col(INSERT_DATE).isNull()).alias("is_listed"),
        )
    )
    key_summary_df = variants_df.groupBy(key).agg(
        F.sum("copies").alias("stored_rows"),
        F.max("stored_at").alias("last_insert_date"),
        F.expr("bool_or(is_listed)").alias("is_listed"),
        F.expr("bool_or(is_listed and stored_at is null)").alias("lists_unstored_row"),
        F.expr("min(stored_at) filter (where is_listed) < max(stored_at)").alias(
            "lists_older_row"
        ),
        F.expr("max(stored_at) filter (where not is_listed) = max(stored_at)").alias(
            "lacks_newest_row"
        ),
    )
    status = (
        F.when(~F.col("is_listed"), "deleted")
        .when(F.col("stored_rows") == 0, "missing")
        .when(
            F.expr("lists_unstored_row or lists_older_row or lacks_newest_row"), "stale"
        )
        .otherwise("in_sync")
    )
    return key_summary_df.select(
        key, status.alias("status"), "stored_rows", "last_insert_date"
    )


def target_source_reconciliation(
    spark: SparkSession, source: str, target: Store | None = None
) -> DataFrame:
    """Reconcile each member's latest stored row with the source, since the load misses deletions and reverts.

    If no target is given, a preview of loading every extract is used as the stored rows.
    """
    extracts_df = read_raw(spark, source, MEMBER_LIST)
    stored_df = (
        target.read(MEMBER_LOAD.table) if target else MEMBER_LOAD.preview(extracts_df)
    )
    return reconcile(
        stored_df, latest_extract(extracts_df).drop(EXTRACTED_AT), "member_recid"
    )


def compute_column_churn(extracts_df: DataFrame, key: str) -> DataFrame:
    """Count, per column, the changes between a key's consecutive states, single-column changes and affected keys.

    A key is ignored in any extract where it has conflicting rows.
    """
    columns = [name for name in extracts_df.columns if name not in (key, EXTRACTED_AT)]
    row_struct = F.struct(*columns)
    states_df = (
        extracts_df.groupBy(key, EXTRACTED_AT)
        .agg(F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest"))
        .filter("least = greatest")
        .select(key, EXTRACTED_AT, "least.*")
    )
    changes_df = detect_changes(states_df, key, EXTRACTED_AT, columns).select(
        key,
        (F.size("changes") == 1).alias("is_sole"),
        F.explode("changes.column_name").alias("column_name"),
    )
    per_key_df = changes_df.groupBy(key, "column_name").agg(
        F.count("*").alias("changes"), F.count_if("is_sole").alias("sole")
    )
    counts_df = per_key_df.groupBy("column_name").agg(
        F.sum("changes").alias("change_count"),
        F.sum("sole").alias("sole_change_count"),
        F.count("*").alias("key_count"),
    )
    column_names_df = create_small_df(
        extracts_df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return column_names_df.join(counts_df, "column_name", "left").fillna(0)


def volatile_column_churn(spark: SparkSession, source: str) -> DataFrame:
    """Report which member columns cause rows to be reloaded, to help choose columns to exclude from the fingerprint."""
    churn_df = compute_column_churn(
        read_raw(spark, source, MEMBER_LIST), "member_recid"
    )
    return churn_df.withColumnRenamed("key_count", "member_count")
