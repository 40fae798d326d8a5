"""Strict CSV parsing for binary file content. Spark's CSV reader repairs malformed quoting and has no line numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstead.functions.columns import ColumnOrName
from loadstead.functions.text import matches

# One RFC 4180 field: either quoted, with inner quotes doubled, or free of quotes and commas.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(content: ColumnOrName) -> Column:
    """Decode UTF-8 bytes and split into lines, stripping the LF and any trailing CR. Invalid bytes become U+FFFD."""
    text = F.make_valid_utf8(F.concat(content, F.lit(b"\n")).cast("string"))
    return F.split(text, r"\r?\n")


def split_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split a line into raw fields. Return null unless it has exactly `num_fields` well-formed fields."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(matches(line, ",".join([_FIELD] * num_fields)), fields)


def unquote(field: Column) -> Column:
    """Strip any enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
