"""Normalize person names so that they match regardless of formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstead.functions.columns import ColumnOrName
from loadstead.functions.text import ascii_lower


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. This uses a UDF as Spark has no built-in, so apply it to distinct values only."""
    return F.pandas_udf(lambda series: series.str.normalize("NFC"), "string")(text)


def normal_name(name: ColumnOrName) -> Column:
    """Normalize a name: apply NFC, lowercase ASCII letters, sort words by code point and join with single spaces."""
    words = F.array_remove(F.split(ascii_lower(normalize_nfc(name)), "[ ,]"), "")
    return F.array_join(F.sort_array(words), " ")
