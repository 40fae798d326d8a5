"""Strict parsers for numbers and dates stored as strings in the sources. Invalid input becomes null.

A plain cast is too lenient for reports: it accepts "1e3", "NaN" and "2024-3" and silently drops digits.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstead.functions.columns import ColumnOrName, as_column

# Reporting data type for hours and monetary amounts.
AMOUNT = "decimal(18,2)"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, the end anchor does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def folded(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters, for comparing flags and logins."""
    return ascii_lower(F.trim(text))


def loose_form(text: ColumnOrName) -> Column:
    """Remove everything except ASCII letters and digits, and lowercase the result."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the text to `data_type`, returning null unless it fully matches `pattern` and is valid for that type."""
    return F.when(matches(text, pattern), as_column(text).try_cast(data_type))


def read_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return cast_if_matches(F.trim(text), "-?[0-9]+", "bigint")


def read_quantity(text: ColumnOrName) -> Column:
    """Parse hours or a percentage with up to six integer digits and two decimal places, ignoring surrounding spaces.

    The precision is kept low so that Spark can sum the values as plain 64-bit integers.
    """
    return cast_if_matches(F.trim(text), "-?[0-9]{1,6}([.][0-9]{1,2})?", "decimal(8,2)")


def read_amount(text: ColumnOrName) -> Column:
    """Parse a formatted amount such as "$12,500.00" or "75%", with up to twelve integer digits and two decimal places."""
    return cast_if_matches(
        F.translate(F.trim(text), "$,%", ""), "-?[0-9]{1,12}([.][0-9]{1,2})?", AMOUNT
    )


def read_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. Year 0 is rejected."""
    return cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd or MM/dd/yyyy format, ignoring surrounding spaces."""
    return read_iso_date(
        F.regexp_replace(
            F.trim(text), r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"
        )
    )


def amount_or_zero(amount: ColumnOrName, data_type: str = AMOUNT) -> Column:
    """Cast the amount to the reporting type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def total(amount: ColumnOrName, data_type: str = AMOUNT) -> Column:
    """Sum the amounts and cast to the reporting type, returning 0 if there are no non-null values."""
    return amount_or_zero(F.sum(amount), data_type)
