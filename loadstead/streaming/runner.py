"""Registry for starting streams by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadstead.operators.routing import Routes
from loadstead.plans.ace_report import SOURCES
from loadstead.plans.delta_loads import SCORECARD_LOAD
from loadstead.schemas import (
    PROJECT_SCORECARDS,
    TIMESHEET_ENTRIES,
    TIMESHEET_FEED,
    RawTable,
)
from loadstead.sources.raw import read_routes
from loadstead.sources.warehouse import Warehouse
from loadstead.streaming.ace_report import stream_report
from loadstead.streaming.appends import (
    ingest_feed,
    ingest_feed_files,
    stream_delta_load,
    stream_fanout,
)
from loadstead.streaming.batches import arriving, arriving_lines
from loadstead.streaming.company_hours import stream_company_hours
from loadstead.streaming.landing_monitor import monitor_landings, build_monitor_session


@dataclass(frozen=True)
class StreamRun:
    """Files arrive under `<inbox>/<table>/`; `source` holds the routes. Without `interval` a stream ends when idle."""

    inbox: str
    target: Warehouse
    source: str | None = None
    interval: str | None = None
    run_no: int = 1

    def arriving(self, table: RawTable, spark: SparkSession | None = None) -> DataFrame:
        """Read a table's Parquet files as a stream, using the target's session by default."""
        return arriving(spark or self.target.spark, f"{self.inbox}/{table.name}", table)

    def arriving_lines(self, table: RawTable) -> DataFrame:
        """Read a table's text files as a stream of lines."""
        return arriving_lines(self.target.spark, f"{self.inbox}/{table.name}")

    def routes(self) -> Routes:
        """Load the routes, which stay fixed while the stream runs."""
        if self.source is None:
            raise ValueError("this stream needs a source that holds the routes")
        return read_routes(self.target.spark, self.source)


STREAMS: dict[str, Callable[[StreamRun], StreamingQuery]] = {
    "bookmarked_feed_ingest": lambda run: ingest_feed(
        run.arriving(TIMESHEET_FEED), run.target, run.run_no
    ),
    "feed_file_ingest": lambda run: ingest_feed_files(
        run.arriving_lines(TIMESHEET_FEED), run.target, run.run_no
    ),
    "stream_scorecard_delta_load": lambda run: stream_delta_load(
        run.arriving(PROJECT_SCORECARDS), SCORECARD_LOAD, run.target, run.interval
    ),
    "stream_vertical_fanout": lambda run: stream_fanout(
        run.arriving(TIMESHEET_ENTRIES), run.routes(), run.target, run.interval
    ),
    "stream_daily_company_hours": lambda run: stream_company_hours(
        run.arriving(TIMESHEET_ENTRIES), run.target, run.interval
    ),
    "stream_landing_monitor": lambda run: monitor_landings(
        run.arriving(TIMESHEET_ENTRIES, build_monitor_session(run.target.spark)),
        run.routes(),
        run.target,
        run.interval,
    ),
    "stream_ace_report": lambda run: stream_report(
        *map(run.arriving, SOURCES), run.target, run.interval
    ),
}
