"""Export each vertical's timesheet as CSV files, globally sorted by member, for consumers outside the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstead.operators.ordering import in_total_order
from loadstead.operators.routing import Routes
from loadstead.plans.verticals import SORT_COLUMN
from loadstead.schemas import TIMESHEET_ENTRIES, VERTICAL_COLUMNS
from loadstead.session import make_temp_path
from loadstead.sources.csv_export import CsvExport
from loadstead.sources.raw import read_raw, read_routes


def export_verticals(entries_df: DataFrame, routes: Routes, export: CsvExport) -> None:
    """Overwrite the export. Read in file name order, each table's rows are sorted by member ascending, nulls first."""
    routed_df = entries_df.filter(routes.is_routed()).select(
        *VERTICAL_COLUMNS, routes.destination()
    )
    export.replace(
        in_total_order(routed_df, ["table_name", SORT_COLUMN]), folder_per="table_name"
    )


def build_member_index(export: CsvExport) -> DataFrame:
    """Return each member's first and last record position within a table's folder (1-based, excluding headers).

    Positions are computed per file and offset by the preceding files' row counts, so no task processes a whole table.
    """
    counts_df = (
        export.read()
        .groupBy("table_name", F.col("_metadata.file_name").alias("file"), SORT_COLUMN)
        .count()
    )
    file_counts_df = counts_df.groupBy("table_name", "file").agg(
        F.sum("count").alias("records")
    )
    running_total = F.sum("records").over(
        Window.partitionBy("table_name").orderBy("file")
    )
    offsets_df = file_counts_df.select(
        "table_name", "file", (running_total - F.col("records")).alias("offset")
    )
    last_position = F.col("offset") + F.sum("count").over(
        Window.partitionBy("table_name", "file").orderBy(SORT_COLUMN)
    )
    return (
        counts_df.join(offsets_df, ["table_name", "file"])
        .withColumn("last", last_position)
        .groupBy("table_name", SORT_COLUMN)
        .agg(
            F.min(F.col("last") - F.col("count") + 1).alias("first_position"),
            F.max("last").alias("last_position"),
        )
    )


def vertical_sorted_export(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Export the timesheet to `folder` (a temp path by default) and return the member index of the written files."""
    export = CsvExport(spark, folder or make_temp_path(spark, "export"))
    export_verticals(
        read_raw(spark, source, TIMESHEET_ENTRIES), read_routes(spark, source), export
    )
    return build_member_index(export)
