"""Estimate the growth in distinct rows of the delta targets, using one HyperLogLog sketch per extract."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.functions.clock import is_in_timestamps
from loadstead.functions.fingerprint import concat_row_values
from loadstead.operators.frames import collect_small, union_by_name
from loadstead.schemas import DELTA_SOURCES, EXTRACTED_AT
from loadstead.sources.raw import read_raw
from loadstead.sources.store import Store
from loadstead.sources.warehouse import Warehouse

SKETCH_TABLE = "extract_sketches"
SKETCH_COLUMNS = (
    ("source_table", "string"),
    (EXTRACTED_AT, "timestamp_ntz"),
    ("source_rows", "bigint"),
    ("sketch", "binary"),
)

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def add_sketches(tables: dict[str, DataFrame], target: Store) -> None:
    """Append a sketch for each extract that lacks one. Already processed extracts are filtered out at the scan."""

    def build_table_sketches(table: str, processed_extracts: list) -> DataFrame:
        extracts = tables[table]
        processed_times = [ts for name, ts in processed_extracts if name == table]
        # Hash first: an all-null row concatenates to an empty string, which the sketch would ignore.
        row_hash = F.xxhash64(concat_row_values(extracts.drop(EXTRACTED_AT).columns))
        return (
            extracts.filter(~is_in_timestamps(EXTRACTED_AT, processed_times))
            .groupBy(F.lit(table).alias("source_table"), EXTRACTED_AT)
            .agg(
                F.count("*").alias("source_rows"),
                F.hll_sketch_agg(row_hash, REGISTER_BITS).alias("sketch"),
            )
        )

    def build_missing_sketches(existing_df: DataFrame, state: dict) -> DataFrame:
        processed_extracts = collect_small(
            existing_df.select("source_table", EXTRACTED_AT), "sketches"
        )
        return union_by_name(
            build_table_sketches(table, processed_extracts) for table in tables
        )

    target.create([SKETCH_TABLE], SKETCH_COLUMNS)
    target.append_missing(SKETCH_TABLE, build_missing_sketches)


def estimate_growth(sketches: DataFrame) -> DataFrame:
    """Estimate the per-extract and cumulative distinct row counts for each table."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("source_table").orderBy(EXTRACTED_AT)
    )
    return sketches.withColumns(
        {
            "distinct_in_extract": F.hll_sketch_estimate("sketch"),
            "distinct_so_far": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def approx_target_growth(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Build sketches for the delta-loaded tables and estimate target growth from the sketches alone."""
    target = target or Warehouse.scratch(spark, SKETCH_TABLE)
    add_sketches(
        {table.name: read_raw(spark, source, table) for table in DELTA_SOURCES}, target
    )
    return estimate_growth(target.read(SKETCH_TABLE))
