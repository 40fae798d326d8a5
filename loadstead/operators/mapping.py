"""Column mappings: select, reorder, rename and cast the columns of a raw table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from loadstead.functions.columns import quoted
from loadstead.schemas import Field

OnError = Literal["fail", "null"]


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its mapping."""


def apply_mapping(
    df: DataFrame, mapping: Sequence[Field], on_error: OnError = "fail"
) -> DataFrame:
    """Select the mapped columns in mapping order, with their target names and types.

    A value that cannot be cast fails the job or becomes null, depending on `on_error`. Nested values mapped to string
    are serialized as JSON. Columns that already have the target type are not cast, preserving predicate pushdown.
    """
    cast_func = {"fail": "cast", "null": "try_cast"}[on_error]
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [source for source, _, _ in mapping if source.lower() not in dtypes]
    if missing:
        raise MissingColumnsError(
            f"the table lacks the mapped columns {', '.join(missing)}"
        )

    def cast_sql(source: str, target_type: str) -> str:
        source_type = dtypes[source.lower()]
        if source_type == target_type:
            return quoted(source)
        if target_type == "string" and source_type.startswith(
            ("struct", "map", "array")
        ):
            return f"to_json({quoted(source)})"
        return f"{cast_func}({quoted(source)} as {target_type})"

    return df.selectExpr(
        *[
            f"{cast_sql(source, dtype)} as {quoted(target)}"
            for source, target, dtype in mapping
        ]
    )
