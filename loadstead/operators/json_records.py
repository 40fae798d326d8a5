"""Parsing of JSON strings, whose field types vary between rows, into typed columns.

Each row is parsed exactly once. Parsing is wrapped in a generator because the optimizer would inline a plain
expression into every filter that references it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.functions import json_text
from loadstead.functions.columns import quoted
from loadstead.operators.balance import spread
from loadstead.schemas import Field

IS_OBJECT = "is_object"


def map_json(
    df: DataFrame,
    json_col: str,
    mapping: Sequence[Field],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `keep_cols`, the mapped fields with their target names and types, `failed_fields` and `is_object`.

    Invalid values never fail the job: they become null and are counted in `failed_fields`. Unmapped fields are dropped.
    """

    # In a projection, a wide mapping would generate a single method too large for the JVM to compile.
    def convert_record(record: Column) -> Column:
        values = [
            json_text.typed_value(record[source], dtype).alias(target)
            for source, target, dtype in mapping
        ]
        non_null_count = F.size(
            F.array_compact(F.array(*[record[source] for source, _, _ in mapping]))
        )
        return F.struct(*values, non_null_count.alias("_filled"))

    records = json_text.parse_fields(json_col, [source for source, _, _ in mapping])
    typed_df = spread(df).select(
        *keep_cols, F.inline_outer(F.transform(records, convert_record))
    )
    targets = [quoted(target) for _, target, _ in mapping]
    failed_count_sql = " - ".join(
        ["_filled", *[f"int({target} is not null)" for target in targets]]
    )
    return typed_df.selectExpr(
        *map(quoted, keep_cols),
        *targets,
        f"{failed_count_sql} as failed_fields",
        f"_filled is not null as {IS_OBJECT}",
    )


def _build_typed_columns(name: str) -> list[Column]:
    value = F.col("_record")[name]
    dtype = json_text.json_type(value)
    literal = json_text.literal_text(value)
    int_value = F.when(dtype == "integer", literal.try_cast("bigint"))
    return [
        int_value.alias(f"{name}_int"),
        F.when(
            dtype.isin("integer", "fraction") & int_value.isNull(),
            literal.try_cast("double"),
        ).alias(f"{name}_double"),
        json_text.string_value(value).alias(f"{name}_string"),
        F.when(dtype.isin("boolean", "array", "object"), dtype).alias(f"{name}_other"),
    ]


def split_by_type(
    df: DataFrame, json_col: str, fields: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Split each field into four columns by JSON type, without coercion. At most one of the four is non-null.

    `<name>_int` holds integers that fit in 64 bits, `<name>_double` other numbers and `<name>_string` strings;
    `<name>_other` is "boolean", "array" or "object". Rows that are not JSON objects are dropped.
    """
    objects = spread(df).select(
        *keep_cols, F.explode(json_text.parse_fields(json_col, fields)).alias("_record")
    )
    return objects.select(
        *keep_cols,
        *[column for name in fields for column in _build_typed_columns(name)],
    )


def get_field_types(
    df: DataFrame, json_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per top-level field of each JSON object, with its `field_name` and `json_type`."""
    objects = spread(df).select(
        *keep_cols, F.explode(json_text.parse_all_fields(json_col)).alias("_record")
    )
    entries = objects.select(
        *keep_cols,
        F.inline(json_text.field_entries("_record")).alias("field_name", "_value"),
    )
    return entries.select(
        *keep_cols,
        "field_name",
        json_text.json_type(F.col("_value")).alias("json_type"),
    )
