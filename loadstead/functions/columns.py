"""Helpers for referencing columns and quoting their names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark SQL treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
