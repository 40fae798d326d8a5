"""Common interface for load targets, backed by either a directory of Parquet tables or a relational database."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from loadstead.sources import staging
from loadstead.sources.staging import Columns, Staged

log = logging.getLogger(__name__)

MAX_WRITE_ATTEMPTS = 4

# Takes a table's existing rows and state, and returns the rows to append or None for a no-op. See `append_missing`.
MissingRowsFn = Callable[[DataFrame, dict], DataFrame | None]


class TableNotFoundError(LookupError):
    """The table does not exist in the target."""


class SchemaMismatchError(ValueError):
    """The data does not match the target table's schema."""


class WriteConflictError(RuntimeError):
    """A write was rejected without committing anything, so it can be recomputed and retried."""


class Store(ABC):
    """A set of named target tables."""

    spark: SparkSession

    @abstractmethod
    def create(self, tables: Iterable[str], columns: Columns) -> None:
        """Create empty tables, skipping any that already exist."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table. An unreadable table must raise an error rather than return an empty result."""

    @abstractmethod
    def state(self, table: str) -> dict:
        """Return the state saved by previous appends to the table."""

    @abstractmethod
    def truncate(self, table: str) -> None:
        """Clear the table's rows and state, preserving its definition."""

    @abstractmethod
    def fill(self, table: str, staged: Staged) -> None:
        """Load staged rows into a truncated table. On failure, the table is left empty."""

    @abstractmethod
    def _new_folder(self) -> str:
        """Return an unused staging path."""

    @abstractmethod
    def _try_append(self, table: str, missing_rows_fn: MissingRowsFn) -> Staged:
        """Attempt `append_missing` once, raising `WriteConflictError` if the table was modified concurrently."""

    def reader(self) -> Callable[[str], DataFrame]:
        """Return a `read` function that uses a consistent snapshot across tables, if the store supports it."""
        return self.read

    def stage(self, df: DataFrame) -> Staged:
        """Stage a DataFrame for loading into a table."""
        return staging.stage(df, self._new_folder())

    def stage_segments(self, df: DataFrame) -> dict[str, Staged]:
        """Stage rows for multiple tables or segments in a single pass."""
        return staging.stage_segments(df, self._new_folder())

    def append_missing(self, table: str, missing_rows_fn: MissingRowsFn) -> Staged:
        """Atomically append the result of `missing_rows_fn(existing_df, state)` and return the appended rows.

        The state is a small JSON object, such as a load's bookmarks. Changes to it are committed with the rows.
        If another writer commits between the read and the append, the missing rows are recomputed on retry.
        """
        for attempt in range(1, MAX_WRITE_ATTEMPTS):
            try:
                return self._try_append(table, missing_rows_fn)
            except WriteConflictError as conflict:
                log.warning(
                    "attempt %d to append to %s was refused: %s",
                    attempt,
                    table,
                    conflict,
                )
        return self._try_append(table, missing_rows_fn)
