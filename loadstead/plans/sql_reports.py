"""Load the result of a user-supplied SQL report into an append-only table."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loadstead.plans.append_loads import DeltaLoad
from loadstead.schemas import EXTRACTED_AT, INSERT_DATE
from loadstead.sources.raw import register_views, scan
from loadstead.sources.staging import materialize
from loadstead.sources.store import Store
from loadstead.sources.warehouse import Warehouse

REPORT_KEY = "report_sha"

SITE_REPORT_TABLE = "site_report"
SITE_REPORT_VIEWS = {
    "site_configurations": "configurations",
    "site_entries": "timesheet_entries",
}
SITE_REPORT = r"""
    WITH configured AS (
        SELECT site_id, count(DISTINCT config_id) AS config_count,
            count(DISTINCT config_id) FILTER (WHERE config_type = 'ACE') AS ace_count
        FROM site_configurations
        WHERE site_id IS NOT NULL AND extracted_at = (SELECT max(extracted_at) FROM site_configurations)
        GROUP BY site_id
    ),
    versions AS (
        SELECT site_id, trim(hours) AS hours,
            row_number() OVER (PARTITION BY time_entry_id ORDER BY landed_at DESC) AS age
        FROM site_entries
    ),
    booked AS (
        SELECT site_id, count(*) AS entry_count,
            sum(try_cast(hours AS decimal(8, 2)))
                FILTER (WHERE hours RLIKE r'\A-?[0-9]{1,6}([.][0-9]{1,2})?\z') AS hours
        FROM versions
        WHERE age = 1 AND site_id IS NOT NULL
        GROUP BY site_id
    )
    SELECT site_id, coalesce(config_count, 0) AS config_count, coalesce(ace_count, 0) AS ace_count,
        coalesce(entry_count, 0) AS entry_count, cast(coalesce(hours, 0) AS decimal(18, 2)) AS total_hours
    FROM configured
    FULL JOIN booked USING (site_id)
"""


def load_report(
    source: str,
    views: Mapping[str, str],
    query: str,
    target: Store,
    table: str,
    run_time: datetime,
    create: bool = False,
) -> None:
    """Register the source tables as views, run the report query, and append rows not already in the target table.

    The fingerprint covers all report columns, in order. Nothing is written if a table, view or column is unknown.
    """
    register_views(
        {view: scan(target.spark, source, name) for view, name in views.items()}
    )
    report_df = target.spark.sql(query)
    if reserved := {REPORT_KEY, INSERT_DATE, EXTRACTED_AT} & set(
        map(str.lower, report_df.columns)
    ):
        raise ValueError(
            f"the load keeps the names {', '.join(sorted(reserved))} for itself; give the column another"
        )
    load = DeltaLoad(table=table, key=REPORT_KEY)
    if create:
        load.create_target(report_df, target)
    # Materialize because the load reads its input twice and the query may be expensive or non-deterministic.
    load.run(materialize(report_df, "report"), target, run_time)


def sql_report_load(
    spark: SparkSession, source: str, run_time: datetime = datetime(2024, 8, 1)
) -> DataFrame:
    """Load configuration counts and booked hours per client site. A second run a day later appends no rows."""
    target = Warehouse.scratch(spark, SITE_REPORT_TABLE)
    for load_time in (run_time, run_time + timedelta(days=1)):
        load_report(
            source,
            SITE_REPORT_VIEWS,
            SITE_REPORT,
            target,
            SITE_REPORT_TABLE,
            load_time,
            create=True,
        )
    return target.read(SITE_REPORT_TABLE)
