"""Timestamp helpers. All timestamps are stored as `timestamp_ntz` in UTC, regardless of the session time zone."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstead.functions.columns import ColumnOrName, quoted

# Time zone of the team that operates the loads.
OPERATIONS_ZONE = "Asia/Kolkata"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def time_literal(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal, cast from a string because `lit` shifts datetimes by the system time zone."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def is_in_timestamps(col_name: str, timestamps: Iterable[datetime]) -> Column:
    """Build an IN predicate on the given timestamps that can be pushed down to the scan."""
    literals = ", ".join(
        f"timestamp_ntz '{as_utc(ts).isoformat()}'" for ts in timestamps
    )
    return F.expr(f"{quoted(col_name)} in ({literals})" if literals else "false")


def to_utc_time(timestamp_col: ColumnOrName) -> Column:
    """Convert a `timestamp`, such as a file modification time, to `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "microsecond",
        F.unix_micros(timestamp_col),
        F.expr("timestamp_ntz '1970-01-01'"),
    )


def local_day(moment: ColumnOrName, time_zone: str = OPERATIONS_ZONE) -> Column:
    """Convert a UTC timestamp to the local date in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), moment).cast("date")


def month_number(date_col: ColumnOrName) -> Column:
    """Return the month of a date or timestamp as a YYYYMM integer (e.g. 202403), used in segment names."""
    return F.year(date_col) * 100 + F.month(date_col)
