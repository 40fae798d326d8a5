"""Read raw Parquet tables whose files have conflicting column types, which Spark cannot do in a single scan."""

import sys
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.functions.columns import quoted
from loadstead.functions.text import read_integer, read_iso_date
from loadstead.operators.frames import create_small_df, union_by_name
from loadstead.operators.mapping import apply_mapping
from loadstead.schemas import Field
from loadstead.sources.files import escape_glob
from loadstead.sources.objects import arrow_folder, repartition_files
from loadstead.sources.raw import CATALOG_PREFIX, scan

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAILURES = "failures"

_TEXT_READERS = {"bigint": read_integer, "date": read_iso_date}


def _read_footer_schemas(files: pa.Array) -> pa.Array:
    locations = map(arrow_folder, files.to_pylist())
    schemas = (
        pq.read_schema(path, filesystem=filesystem) for filesystem, path in locations
    )
    return pa.array(
        [
            str(sorted((field.name, str(field.type)) for field in schema))
            for schema in schemas
        ],
        pa.string(),
    )


def _resolve_table_location(spark: SparkSession, source: str, table_name: str) -> str:
    """Return the table's storage location. For catalog tables, also invalidate the cached file listing."""
    if not source.startswith(CATALOG_PREFIX):
        return f"{source.rstrip('/')}/{table_name}.parquet"
    qualified_name = f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}"
    spark.catalog.refreshTable(qualified_name)
    details_df = spark.sql(
        "describe extended identifier(:table)", {"table": qualified_name}
    )
    return details_df.filter("col_name = 'Location'").collect()[-1].data_type


def scan_by_schema(
    spark: SparkSession, source: str, table_name: str
) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema in the table.

    Executors read the Parquet footers; only paths and schema hashes are collected to the driver.
    """
    reader = spark.read.option(
        "basePath", _resolve_table_location(spark, source, table_name)
    )
    table_df = scan(spark, source, table_name)
    files = [[unquote(file)] for file in table_df.inputFiles()]
    if len(files) < 2 and not source.startswith(CATALOG_PREFIX):
        return [table_df]
    files_df = repartition_files(
        create_small_df(spark, files, "file string"), len(files), 0
    )
    files_by_schema = defaultdict(list)
    for file, digest in files_df.select(
        "file", F.md5(F.arrow_udf(_read_footer_schemas, "string")("file"))
    ).collect():
        files_by_schema[digest].append(escape_glob(file))
    return [reader.parquet(*paths) for paths in files_by_schema.values()] or [table_df]


def _apply_strict_mapping(df: DataFrame, mapping: Sequence[Field]) -> DataFrame:
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatched = [
        field
        for field in mapping
        if source_types.get(field.source.lower()) != field.type != "string"
    ]
    text_df = apply_mapping(
        df,
        [
            field._replace(type="string") if field in mismatched else field
            for field in mapping
        ],
    )

    def parse_field(field: Field) -> Column:
        column = F.col(quoted(field.target))
        if field not in mismatched:
            return column
        return (
            _TEXT_READERS[field.type](column)
            if field.type in _TEXT_READERS
            else column.try_cast(field.type)
        )

    def get_failure(field: Field) -> Column:
        text = F.col(quoted(field.target))
        return F.when(
            text.isNotNull() & parse_field(field).isNull(),
            F.struct(F.lit(field.target), text.alias("text")),
        )

    failures = F.array(*map(get_failure, mismatched)).cast(
        "array<struct<column_name: string, original_text: string>>"
    )
    parsed_columns = [parse_field(field).alias(field.target) for field in mapping]
    return text_df.select(*parsed_columns, F.array_compact(failures).alias(FAILURES))


def read_mixed(
    spark: SparkSession, source: str, table_name: str, mapping: Sequence[Field]
) -> DataFrame:
    """Read the mapped columns from all files as their declared types, adding a `failures` column.

    Values with a mismatched type are cast to string and parsed strictly. Unparseable values become null, and their
    `column_name` and `original_text` are recorded in the row's `failures`. Fails if any file lacks a mapped column.
    """
    return union_by_name(
        _apply_strict_mapping(df, mapping)
        for df in scan_by_schema(spark, source, table_name)
    )
