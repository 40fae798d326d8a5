"""Helpers for raw tables that accumulate full extracts of a source report, identified by `extracted_at`.

Table size is driven by the number of records, not the number of extracts. After deduplicating to one row per record
and extract, a record's history is small enough for a window function.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.functions.clock import time_literal
from loadstead.operators.frames import collect_small
from loadstead.operators.mapping import MissingColumnsError
from loadstead.schemas import EXTRACTED_AT


def is_stacked(*tables: DataFrame) -> bool:
    """Return whether the tables have `extracted_at`. Raise `MissingColumnsError` if only some of them do."""
    has_timestamp = {EXTRACTED_AT in table.columns for table in tables}
    if len(has_timestamp) > 1:
        raise MissingColumnsError(
            f"some of the tables lack {EXTRACTED_AT}, so their extracts cannot be paired"
        )
    return has_timestamp.pop()


def list_extract_times(df: DataFrame) -> list[datetime]:
    """Return the distinct extract timestamps, oldest first."""
    return sorted(
        row[0] for row in collect_small(df.select(EXTRACTED_AT).distinct(), "extracts")
    )


def latest_extract_time(df: DataFrame) -> datetime | None:
    """Return the latest extract timestamp, or None if there are no extracts."""
    return df.agg(F.max(EXTRACTED_AT)).first()[0]


def extract_at(df: DataFrame, extract_time: datetime) -> DataFrame:
    """Return the rows extracted at `extract_time`, without the `extracted_at` column."""
    return df.filter(F.col(EXTRACTED_AT) == time_literal(extract_time)).drop(
        EXTRACTED_AT
    )


def extracts_before(df: DataFrame, extract_time: datetime) -> DataFrame:
    """Return the rows extracted before `extract_time`."""
    return df.filter(F.col(EXTRACTED_AT) < time_literal(extract_time))


def latest_extract(df: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Filter `df` to its latest `extracted_at`, or to the latest in `of` if given. Evaluated lazily."""
    latest_time = (df if of is None else of).agg(F.max(EXTRACTED_AT)).scalar()
    return df.filter(F.col(EXTRACTED_AT) == latest_time)


def earlier_extracts(df: DataFrame) -> DataFrame:
    """Return the rows of every extract except the latest. Evaluated lazily."""
    return df.filter(F.col(EXTRACTED_AT) < df.agg(F.max(EXTRACTED_AT)).scalar())


def next_extract_time(
    extract_times: Sequence[datetime], column: str = EXTRACTED_AT
) -> Column:
    """Map the timestamp in `column` to the next one in `extract_times`, or to null for the last."""
    if len(extract_times) < 2:
        return F.lit(None).cast("timestamp_ntz")
    next_time_map = F.create_map(
        *[
            time_literal(timestamp)
            for pair in pairwise(extract_times)
            for timestamp in pair
        ]
    )
    return F.try_element_at(next_time_map, column)
