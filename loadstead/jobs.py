"""Run batch jobs by name, individually or concurrently, and resume interrupted runs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.estimates import (
    hours_forecast,
    new_row_screen,
    target_growth,
    vertical_prediction,
)
from loadstead.functions.clock import utc_now
from loadstead.history import member_periods, site_files
from loadstead.operators.frames import union_by_name
from loadstead.operators.mapping import OnError
from loadstead.operators.routing import Routes, summarise_tables
from loadstead.plans import (
    ace_report,
    cost_rates,
    delta_loads,
    feed,
    landing,
    members,
    scorecards,
    verticals,
)
from loadstead.plans.append_loads import AppendLoad
from loadstead.plans.maintenance import ACE_COMPACTED_LOAD
from loadstead.plans.vertical_export import export_verticals
from loadstead.plans.vertical_upsert import merge_entries
from loadstead.quality import routes, timesheet
from loadstead.queries import bind_parameters
from loadstead.schemas import (
    MEMBER_LIST,
    PROJECT_SCORECARDS,
    PROJECT_TIME,
    RAW_TABLES,
    SITE_FILES,
    TIMESHEET_ENTRIES,
    VERTICAL_ROUTES,
    RawTable,
)
from loadstead.session import run_concurrently
from loadstead.sources.csv_export import CsvExport
from loadstead.sources.files import Folder
from loadstead.sources.objects import ObjectFolder, read_drop_folder
from loadstead.sources.raw import read_raw, read_routes
from loadstead.sources.store import Store
from loadstead.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Sources, targets and settings shared by the jobs in a run.

    - `objects` is the destination for landed files and the export.
    - `files` is the raw file folder for file-based jobs.
    - `routes_source` is the location of the routing table, if it is not in `source`.
    - `run_time` is the run timestamp for append-only loads; see `AppendLoad.load`.
    - `ignored` lists extra columns to exclude from a new table's fingerprints, in the append-only loads that have them.
    - `source_tables` and `target_tables` override the names of raw tables and append-only target tables.
    - `single_extract` declares that each extract table holds a single extract and has no `extracted_at` column.
    - `on_error` controls whether a raw value that cannot be cast to its declared type fails the load or becomes null.
    - `parameters` are passed to the jobs that maintain derived tables; see `bind_parameters`.
    - `create` lets a load or refresh create a missing target table, which is otherwise an error.
    """

    source: str
    target: Store
    objects: ObjectFolder | None = None
    files: str | None = None
    routes_source: str | None = None
    run_time: datetime | None = None
    ignored: Sequence[str] = ()
    parameters: Mapping[str, str] = field(default_factory=dict)
    create: bool = False
    source_tables: Mapping[str, str] = field(default_factory=dict)
    target_tables: Mapping[str, str] = field(default_factory=dict)
    single_extract: bool = False
    on_error: OnError = "fail"

    @property
    def spark(self) -> SparkSession:
        """The Spark session for this run."""
        return self.target.spark

    @property
    def warehouse(self) -> Warehouse:
        """The target as a `Warehouse`, for jobs that replace tables atomically, which JDBC does not support."""
        if not isinstance(self.target, Warehouse):
            raise ValueError("this job needs a warehouse folder as its target")
        return self.target

    def named(self, table: RawTable) -> RawTable:
        """Return the raw table with any name override from `source_tables` applied."""
        return replace(table, name=self.source_tables.get(table.name, table.name))

    def read(self, table: RawTable) -> DataFrame:
        """Read a raw table from the source, mapped to its declared schema."""
        return read_raw(
            self.spark,
            self.source,
            self.named(table),
            self.single_extract,
            self.on_error,
        )

    @cached_property
    def routes(self) -> Routes:
        """The mapping from each vertical to its reporting table."""
        return read_routes(
            self.spark, self.routes_source or self.source, self.named(VERTICAL_ROUTES)
        )

    def needs(self, setting: str):
        """Return an optional setting that a job requires, raising `ValueError` if it is unset."""
        if getattr(self, setting) is None:
            raise ValueError(f"this job needs the run's {setting!r} setting")
        return getattr(self, setting)


class Job(ABC):
    """A load that can be restarted after an interruption at any point without losing or duplicating rows."""

    @abstractmethod
    def execute(self, ctx: Run) -> bool:
        """Run the load and return whether all of its targets were loaded."""

    @abstractmethod
    def count_targets(self, ctx: Run) -> DataFrame:
        """Return `table_name` and `row_count` for each target, counted from the stored data."""


def _count_rows(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(
        F.lit(table_name).alias("table_name"), F.count("*").alias("row_count")
    )


@dataclass(frozen=True)
class AppendJob(Job):
    """Appends rows from one raw table, or rows derived from several. The first table determines which extracts exist."""

    load: AppendLoad
    tables: Sequence[RawTable]
    derived_columns: Sequence[str] = ()

    @property
    def columns(self) -> Sequence[str]:
        """The names of the loaded columns."""
        return self.derived_columns or self.tables[0].columns

    def load_for(self, ctx: Run) -> AppendLoad:
        """Return the load configured with the run's table names and ignored columns."""
        return replace(
            self.load,
            table=ctx.target_tables.get(self.load.table, self.load.table),
            ignored=(
                *self.load.ignored,
                *(name for name in ctx.ignored if name in self.columns),
            ),
            source_name=ctx.named(self.tables[0]).name,
        )

    def execute(self, ctx: Run) -> bool:
        source_df, *join_dfs = map(ctx.read, self.tables)
        load = self.load_for(ctx)
        if ctx.create:
            load.create_target(source_df, ctx.target, join_dfs)
        load.load(source_df, ctx.target, ctx.run_time, join_dfs)
        return True

    def count_targets(self, ctx: Run) -> DataFrame:
        table = self.load_for(ctx).table
        return _count_rows(ctx.target.read(table), table)


class VerticalJob(Job):
    """Base class for jobs that write to the vertical reporting tables."""

    def count_targets(self, ctx: Run) -> DataFrame:
        return summarise_tables(
            verticals.stored_rows(ctx.routes, ctx.target), ctx.routes.tables
        )


@dataclass(frozen=True)
class RefreshJob(VerticalJob):
    """Truncates and reloads each vertical's reporting table from the run's `entries`."""

    entries: Callable[[Run], DataFrame]

    def execute(self, ctx: Run) -> bool:
        if ctx.create:
            verticals.create_tables(ctx.routes, ctx.target)
        outcomes = verticals.refresh_tables(self.entries(ctx), ctx.routes, ctx.target)
        return all(outcome.status == "loaded" for outcome in outcomes)


class MixedTypesJob(VerticalJob):
    """Refreshes the reporting tables from raw timesheet files with inconsistent column types."""

    def execute(self, ctx: Run) -> bool:
        if ctx.create:
            verticals.create_tables(ctx.routes, ctx.target)
        table_name = ctx.named(TIMESHEET_ENTRIES).name
        outcomes = verticals.refresh_from_mixed_files(
            ctx.source, table_name, ctx.routes, ctx.target
        )
        return all(outcome.status == "loaded" for outcome in outcomes)


class PublishJob(VerticalJob):
    """Atomically replaces the reporting tables of all verticals."""

    def execute(self, ctx: Run) -> bool:
        if ctx.create:
            verticals.create_tables(ctx.routes, ctx.warehouse)
        verticals.publish_tables(ctx.read(TIMESHEET_ENTRIES), ctx.routes, ctx.warehouse)
        return True


class UpsertJob(VerticalJob):
    """Upserts the source entries, either a daily increment or the full set, into the vertical tables as one batch."""

    def execute(self, ctx: Run) -> bool:
        for merge_stats in merge_entries(
            ctx.read(TIMESHEET_ENTRIES), ctx.routes, ctx.warehouse
        ):
            log.info(
                "merged into %s: %d inserted, %d updated, %d deleted, %d held",
                *merge_stats,
            )
        return True


class ExportJob(Job):
    """Replaces the sorted CSV export of the verticals in the object folder."""

    FOLDER = "vertical_export"

    def _export(self, ctx: Run) -> CsvExport:
        return CsvExport(ctx.spark, f"{ctx.needs('objects').uri}/{self.FOLDER}")

    def execute(self, ctx: Run) -> bool:
        export = self._export(ctx)
        export_verticals(ctx.read(TIMESHEET_ENTRIES), ctx.routes, export)
        log.info("exported the verticals to %s", export.folder())
        return True

    def count_targets(self, ctx: Run) -> DataFrame:
        return _count_rows(self._export(ctx).read(), self.FOLDER)


@dataclass(frozen=True)
class DerivedTablesJob(Job):
    """Updates the warehouse tables that a query maintains, creating them if needed."""

    query: Callable[[SparkSession, str, Warehouse], DataFrame]
    tables: Sequence[str]

    def execute(self, ctx: Run) -> bool:
        if ctx.source_tables or ctx.single_extract or ctx.on_error != "fail":
            raise ValueError(
                "this job reads the raw tables only under their own names and as they are declared"
            )
        bind_parameters(self.query, ctx.parameters)(
            ctx.spark, ctx.source, ctx.warehouse
        )
        return True

    def count_targets(self, ctx: Run) -> DataFrame:
        return union_by_name(
            _count_rows(ctx.target.read(table), table) for table in self.tables
        )


class LandingJob(Job):
    """Copies the latest version of each site file, from the raw table or a folder, to the object folder."""

    @staticmethod
    def _versions(ctx: Run) -> DataFrame:
        return (
            read_drop_folder(ctx.spark, ctx.files)
            if ctx.files
            else ctx.read(SITE_FILES)
        )

    def execute(self, ctx: Run) -> bool:
        landing.land_files(
            self._versions(ctx), ctx.needs("objects"), is_dealt_out=bool(ctx.files)
        )
        return True

    def count_targets(self, ctx: Run) -> DataFrame:
        return _count_rows(
            landing.read_landed_metadata(self._versions(ctx), ctx.needs("objects")),
            landing.LANDING_PREFIX,
        )


_ACE_JOB = AppendJob(ace_report.ACE_LOAD, ace_report.SOURCES, ace_report.REPORT_COLUMNS)

# Jobs included in a regular run. They are independent of each other.
REGULAR_JOBS: dict[str, Job] = {
    "ace_report_load": _ACE_JOB,
    "member_list_delta_load": AppendJob(delta_loads.MEMBER_LOAD, [MEMBER_LIST]),
    "project_time_delta_load": AppendJob(delta_loads.PROJECT_TIME_LOAD, [PROJECT_TIME]),
    "scorecard_delta_load": AppendJob(delta_loads.SCORECARD_LOAD, [PROJECT_SCORECARDS]),
    "timesheet_vertical_refresh": RefreshJob(lambda ctx: ctx.read(TIMESHEET_ENTRIES)),
    "cost_file_landing": LandingJob(),
}

_DERIVED_TABLES = {
    cost_rates.cost_rates_load: (cost_rates.RATES_TABLE, cost_rates.QUARANTINE_TABLE),
    feed.feed_typed_mapping: (feed.TYPED_TABLE,),
    feed.feed_quarantine: (feed.ACCEPTED_TABLE, feed.QUARANTINE_TABLE),
    members.member_merge: (members.MEMBERS_TABLE,),
    scorecards.scorecard_typed_load: (scorecards.TYPED_TABLE,),
    routes.unrouted_entries: (routes.QUARANTINE_TABLE,),
    timesheet.timesheet_validation: (timesheet.CLEAN_TABLE, timesheet.QUARANTINE_TABLE),
    member_periods.member_history: (member_periods.HISTORY_TABLE,),
    site_files.site_file_changes: (site_files.MANIFEST_TABLE,),
    target_growth.approx_target_growth: (target_growth.SKETCH_TABLE,),
    new_row_screen.approx_new_row_screen: (
        new_row_screen.summary_table(delta_loads.PROJECT_TIME_LOAD.key),
    ),
    hours_forecast.project_hours_forecast: hours_forecast.TABLES,
    vertical_prediction.unrouted_vertical_prediction: vertical_prediction.TABLES,
}

JOBS: dict[str, Job] = {
    **REGULAR_JOBS,
    "ace_report_delta_load": replace(_ACE_JOB, load=ace_report.ACE_DELTA_LOAD),
    "ace_compacted_load": replace(_ACE_JOB, load=ACE_COMPACTED_LOAD),
    "member_nullsafe_delta_load": AppendJob(
        delta_loads.MEMBER_NULLSAFE_LOAD, [MEMBER_LIST]
    ),
    "project_time_stable_delta_load": AppendJob(
        delta_loads.PROJECT_TIME_STABLE_LOAD, [PROJECT_TIME]
    ),
    "feed_vertical_refresh": RefreshJob(
        lambda ctx: feed.read_feed_files(ctx.spark, ctx.needs("files"))
    ),
    "mixed_type_table_load": MixedTypesJob(),
    "vertical_refresh_safe_publish": PublishJob(),
    "vertical_incremental_upsert": UpsertJob(),
    "vertical_sorted_export": ExportJob(),
    **{
        query.__name__: DerivedTablesJob(query, tables)
        for query, tables in _DERIVED_TABLES.items()
    },
}


def _execute(name: str, ctx: Run) -> str:
    try:
        return "finished" if JOBS[name].execute(ctx) else "incomplete"
    except Exception as error:
        log.error("job %s failed: %s", name, error)
        raise


def _validate_names(job_names: Sequence[str], ctx: Run) -> None:
    append_jobs = [
        JOBS[name] for name in job_names if isinstance(JOBS.get(name), AppendJob)
    ]
    checks = {
        "jobs": (job_names, JOBS),
        "columns to ignore": (
            ctx.ignored,
            [column for job in append_jobs for column in job.columns],
        ),
        "raw tables": (ctx.source_tables, [table.name for table in RAW_TABLES]),
        "target tables": (ctx.target_tables, [job.load.table for job in append_jobs]),
    }
    for label, (requested, allowed) in checks.items():
        if unknown := [name for name in requested if name not in allowed]:
            raise ValueError(
                f"unknown {label}: {', '.join(unknown)}; choose from {', '.join(allowed)}"
            )


def run_jobs(
    job_names: Sequence[str], ctx: Run, progress_folder: str | None = None
) -> dict[str, str]:
    """Run the named jobs concurrently and return each job's status: "finished", "incomplete" or "skipped".

    Finished jobs are recorded in `progress_folder` and skipped by later calls that use the same folder.
    A failed job does not block the others; every error is logged, and the first is raised at the end.
    """
    _validate_names(job_names, ctx)
    progress = Folder(ctx.spark, progress_folder) if progress_folder else None

    def run_job(name: str) -> str:
        if progress and progress.has_record(name):
            status = "skipped"
        else:
            status = _execute(name, ctx)
        if progress and status == "finished":
            progress.publish_record(name, {"finished_at": utc_now().isoformat()})
        log.info("job %s: %s", name, status)
        return status

    job_names = list(dict.fromkeys(job_names))
    return dict(zip(job_names, run_concurrently(ctx.spark, run_job, job_names)))


def count_target_rows(job_names: Sequence[str], ctx: Run) -> DataFrame:
    """Return `job_name`, `target_name` and `row_count` for each target of the named jobs."""

    def count_job_targets(name: str) -> DataFrame:
        counts = JOBS[name].count_targets(ctx)
        return counts.select(
            F.lit(name).alias("job_name"),
            F.col("table_name").alias("target_name"),
            "row_count",
        )

    return union_by_name(run_concurrently(ctx.spark, count_job_targets, job_names))
