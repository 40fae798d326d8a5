"""Append-only loads. Rows are never updated or deleted, so the target keeps a version history."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.functions.clock import as_utc, is_in_timestamps, time_literal, utc_now
from loadstead.functions.columns import quoted
from loadstead.functions.fingerprint import plain_fingerprint
from loadstead.operators import delta
from loadstead.operators.extracts import list_extract_times, is_stacked
from loadstead.operators.frames import collect_small
from loadstead.plans.bookmarks import Bookmarks
from loadstead.plans.personal_data import PersonalData
from loadstead.schemas import EXTRACTED_AT, INSERT_DATE
from loadstead.sources.staging import Columns, materialize, create_empty_df
from loadstead.sources.store import SchemaMismatchError, Store
from loadstead.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def with_insert_date(
    extracts: DataFrame, extract_by_run_time: dict[datetime, datetime]
) -> DataFrame:
    """Replace `extracted_at` with `insert_date`, the timestamp of the run that loads each extract."""
    overrides = [
        F.when(
            F.col(EXTRACTED_AT) == time_literal(extract_time), time_literal(run_time)
        )
        for run_time, extract_time in extract_by_run_time.items()
        if run_time != extract_time
    ]
    return extracts.withColumn(
        INSERT_DATE, F.coalesce(*overrides, F.col(EXTRACTED_AT))
    ).drop(EXTRACTED_AT)


@dataclass(frozen=True, kw_only=True)
class AppendLoad(ABC):
    """Base class for idempotent loads that add the run timestamp to extracts and append the rows the target lacks.

    `ignored` lists volatile columns to exclude from change detection; it is saved in the table state for later loads.
    `derive` builds the rows to load from several raw tables; without it, the source rows are used directly. Loaded
    extracts are bookmarked under `source_name`, so several sources can write to one table. The `personal` values of
    members erased from the target are not stored.
    """

    table: str
    ignored: Sequence[str] = ()
    derive: Callable[..., DataFrame] | None = None
    source_name: str = ""
    personal: PersonalData | None = None

    @abstractmethod
    def owed(
        self, incoming_df: DataFrame, existing_df: DataFrame, single_run: bool
    ) -> DataFrame:
        """Return the rows to append, given incoming rows with `insert_date` and the target's existing rows."""

    @abstractmethod
    def target_columns(self, source: DataFrame) -> Columns:
        """Return the target schema for this source."""

    def compared_columns(self, source: DataFrame) -> list[str]:
        """Return the columns used for change detection."""
        unknown_cols = set(self.ignored) - set(source.columns)
        if unknown_cols:
            raise ValueError(
                f"cannot ignore unknown columns: {', '.join(sorted(unknown_cols))}"
            )
        return [
            name
            for name in source.columns
            if name not in (*self.ignored, EXTRACTED_AT, INSERT_DATE)
        ]

    def allowed_in(
        self, target: Store, new_df: DataFrame, source: DataFrame
    ) -> DataFrame:
        """Return the rows to append, with personal data redacted for members erased from the target."""
        return (
            self.personal.allowed_in(target, new_df, source)
            if self.personal
            else new_df
        )

    def _rows_of(self, source_dfs: Sequence[DataFrame]) -> DataFrame:
        if self.derive:
            return self.derive(*source_dfs)
        (source,) = source_dfs
        return source

    def create_target(
        self, source: DataFrame, target: Store, joined: Sequence[DataFrame] = ()
    ) -> None:
        """Create the target table if missing. Runs never do this, so a wrong location cannot trigger a full reload."""
        empty_df = self._rows_of(
            [create_empty_df(target.spark, df.dtypes) for df in (source, *joined)]
        )
        target.create([self.table], self.target_columns(empty_df))

    def as_stored(self, bookmarks: Bookmarks) -> Self:
        """Return a copy that uses the table's saved ignored columns, initializing them from this load if unset."""
        if bookmarks.ignored() is None:
            bookmarks.set_ignored(self.ignored)
        if unexpected := set(self.ignored) - set(bookmarks.ignored()):
            raise SchemaMismatchError(
                f"table {self.table!r} compares {', '.join(sorted(unexpected))}; migrate it first"
            )
        return replace(self, ignored=bookmarks.ignored())

    def repeated_runs(
        self, run_times: set[datetime], existing_df: DataFrame, bookmarks: Bookmarks
    ) -> set[datetime]:
        """Return the run times already processed. Override in loads that cannot detect a retry from its rows."""
        return set()

    def _append(
        self,
        source_dfs: Sequence[DataFrame],
        target: Store,
        get_runs: Callable[[Bookmarks], dict[datetime, datetime]],
    ) -> None:
        """Process pending runs in one pass and one commit. `get_runs` returns a map of run time to extract time."""
        empty_df = self._rows_of(
            [create_empty_df(target.spark, df.dtypes) for df in source_dfs]
        )
        self.compared_columns(empty_df)

        def get_rows_to_append(existing_df: DataFrame, state: dict) -> DataFrame | None:
            bookmarks = Bookmarks(state)
            load = self.as_stored(bookmarks)
            required_cols = {name.lower() for name, _ in load.target_columns(empty_df)}
            if missing_cols := required_cols - {
                name.lower() for name in existing_df.columns
            }:
                raise SchemaMismatchError(
                    f"table {self.table!r} lacks the columns {', '.join(sorted(missing_cols))}"
                )
            runs = get_runs(bookmarks)
            for run_time in load.repeated_runs(set(runs), existing_df, bookmarks):
                log.warning(
                    "%s already holds a run of %s, so this one is taken for a retry",
                    self.table,
                    run_time,
                )
                del runs[run_time]
            if not runs:
                return None
            log.info(
                "loading the runs of %s into %s", ", ".join(map(str, runs)), self.table
            )
            bookmarks.add_runs(runs)
            incoming_df = self._rows_of(
                [
                    df.filter(is_in_timestamps(EXTRACTED_AT, runs.values()))
                    for df in source_dfs
                ]
            )
            new_df = load.owed(
                with_insert_date(incoming_df, runs),
                existing_df,
                single_run=len(runs) == 1,
            )
            return self.allowed_in(target, new_df, incoming_df)

        appended = target.append_missing(self.table, get_rows_to_append)
        if log.isEnabledFor(logging.INFO):
            log.info("appended %d rows to %s", appended.read().count(), self.table)

    def run(
        self,
        extract: DataFrame,
        target: Store,
        run_time: datetime,
        joined: Sequence[DataFrame] = (),
    ) -> None:
        """Load a single extract that has no `extracted_at` column."""
        run_time_utc = as_utc(run_time)
        source_dfs = [
            df.withColumn(EXTRACTED_AT, time_literal(run_time_utc))
            for df in (extract, *joined)
        ]
        self._append(source_dfs, target, lambda bookmarks: {run_time_utc: run_time_utc})

    def load(
        self,
        source: DataFrame,
        target: Store,
        run_time: datetime | None = None,
        joined: Sequence[DataFrame] = (),
    ) -> None:
        """Incrementally load the target from a source table and any tables that `derive` joins to it.

        Tables without `extracted_at` are treated as one extract, loaded at `run_time` (default: now). For stacked
        tables, every unbookmarked extract up to `run_time`, including late arrivals, is treated as its own run, oldest
        first. `insert_date` is set to `extracted_at`, but the latest extract the table has seen uses `run_time`, if given.
        """
        if not is_stacked(source, *joined):
            self.run(source, target, run_time or utc_now(), joined)
            return
        eligible_df = (
            source.filter(F.col(EXTRACTED_AT) <= time_literal(run_time))
            if run_time
            else source
        )

        def plan_pending_runs(bookmarks: Bookmarks) -> dict[datetime, datetime]:
            processed_times = bookmarks.extracts(self.source_name)
            pending_times = list_extract_times(
                eligible_df.filter(~is_in_timestamps(EXTRACTED_AT, processed_times))
            )
            if not pending_times:
                log.warning(
                    "%s has no extract to load up to %s", self.table, run_time or "now"
                )
            bookmarks.add_extracts(self.source_name, pending_times)
            latest_time = max([*processed_times, *pending_times], default=None)
            # A retry may find an extract that arrived after the first attempt, which already used this run time.
            can_use_run_time = run_time and as_utc(run_time) not in (
                bookmarks.runs() or {}
            )
            return {
                as_utc(run_time) if can_use_run_time and ts == latest_time else ts: ts
                for ts in pending_times
            }

        self._append([source, *joined], target, plan_pending_runs)

    def load_afresh(
        self, source: DataFrame, joined: Sequence[DataFrame] = ()
    ) -> Warehouse:
        """Run a full load into an empty scratch warehouse in the shared working directory."""
        target = Warehouse.scratch(source.sparkSession, self.table)
        self.create_target(source, target, joined)
        self.load(source, target, joined=joined)
        return target

    def preview(self, extracts: DataFrame) -> DataFrame:
        """Return the rows that loading these extracts would add to an empty target, without writing to it."""
        empty_df = create_empty_df(extracts.sparkSession, self.target_columns(extracts))
        return self.owed(
            extracts.withColumnRenamed(EXTRACTED_AT, INSERT_DATE),
            empty_df,
            single_run=False,
        )


@dataclass(frozen=True, kw_only=True)
class DeltaLoad(AppendLoad):
    """Appends rows whose fingerprint is not in the target. `keep_repeats` preserves duplicates within a run."""

    key: str
    fingerprint: Callable[[Sequence[str]], Column] = plain_fingerprint
    keep_repeats: bool = True

    def keyed(self, df: DataFrame) -> DataFrame:
        """Project timestamped source rows to the target schema: value columns, fingerprint, `insert_date`."""
        value_cols = [quoted(name) for name in df.columns if name != INSERT_DATE]
        return df.select(
            *value_cols,
            self.fingerprint(self.compared_columns(df)).alias(self.key),
            INSERT_DATE,
        )

    def owed(
        self, incoming_df: DataFrame, existing_df: DataFrame, single_run: bool
    ) -> DataFrame:
        keyed_df = self.keyed(incoming_df)
        if self.derive:
            # Materialize to avoid recomputing the join, since the rows are read more than once below.
            keyed_df = materialize(keyed_df, self.table)
        get_new_rows = delta.new_rows if self.keep_repeats else delta.new_rows_once
        return get_new_rows(keyed_df, existing_df, self.key)

    def target_columns(self, source: DataFrame) -> Columns:
        return [
            *source.drop(EXTRACTED_AT).dtypes,
            (self.key, "string"),
            (INSERT_DATE, "timestamp_ntz"),
        ]


@dataclass(frozen=True, kw_only=True)
class SnapshotLoad(DeltaLoad):
    """Appends a full fingerprinted snapshot per run. A run with an already recorded timestamp is skipped as a retry."""

    def repeated_runs(
        self, run_times: set[datetime], existing_df: DataFrame, bookmarks: Bookmarks
    ) -> set[datetime]:
        if bookmarks.runs() is None:
            # An externally populated table has no run history, so bootstrap it with a one-time scan.
            existing_runs = collect_small(
                existing_df.select(INSERT_DATE).dropna().distinct(), "stored runs"
            )
            bookmarks.add_runs({run_time: run_time for (run_time,) in existing_runs})
        return run_times & set(bookmarks.runs())

    def owed(
        self, incoming_df: DataFrame, existing_df: DataFrame, single_run: bool
    ) -> DataFrame:
        return self.keyed(incoming_df)


@dataclass(frozen=True, kw_only=True)
class MultisetLoad(AppendLoad):
    """Appends the multiset difference of source and target, for keyless rows whose duplicates may be separate bookings.

    Ignored columns are not stored.
    """

    def owed(
        self, incoming_df: DataFrame, existing_df: DataFrame, single_run: bool
    ) -> DataFrame:
        get_new_rows = (
            delta.surplus_copies if single_run else delta.surplus_copies_of_runs
        )
        return get_new_rows(
            incoming_df, existing_df, self.compared_columns(incoming_df)
        )

    def target_columns(self, source: DataFrame) -> Columns:
        compared_df = source.select(*self.compared_columns(source))
        return [
            *compared_df.dtypes,
            ("copy_no", "bigint"),
            (INSERT_DATE, "timestamp_ntz"),
        ]
