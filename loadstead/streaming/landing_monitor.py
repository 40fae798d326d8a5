"""Monitoring of incoming timesheet rows for volume, late bookings and unrouted rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstead.operators.routing import Routes
from loadstead.schemas import LANDED_AT
from loadstead.sources.warehouse import Transaction, Warehouse
from loadstead.streaming.batches import start_stream

MONITOR_TABLE = "landing_monitor"

WINDOW = "24 hours"
SLIDE = "6 hours"
LATE_AFTER_DAYS = 7

# Rows are pre-aggregated before the shuffle, and the state grows by only four rows per table per day.
STATE_PARTITIONS = 2


def count_by_window(df: DataFrame, routes: Routes) -> DataFrame:
    """Count total, late and undated rows per sliding `landed_at` window and destination, in streaming or batch."""
    days_late = F.datediff(F.col(LANDED_AT).cast("date"), "date")
    counts_df = df.groupBy(
        F.window(LANDED_AT, WINDOW, SLIDE), routes.destination()
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(days_late > LATE_AFTER_DAYS).alias("late_rows"),
        F.count_if(F.col("date").isNull()).alias("undated_rows"),
    )
    return counts_df.select(
        F.col("window.start").alias("window_start"), *counts_df.columns[1:]
    )


def build_monitor_session(spark: SparkSession) -> SparkSession:
    """Clone the session for the monitor's input with few shuffle partitions, since each has its own state store."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, spark.conf.get(key, value))
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return session


def monitor_landings(
    df: DataFrame, routes: Routes, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of window counts. There is no watermark, so windows accept arbitrarily late rows."""
    counts_df = count_by_window(df, routes)
    target.create([MONITOR_TABLE], counts_df.dtypes)

    def overwrite_counts(all_counts_df: DataFrame, transaction: Transaction) -> None:
        transaction.replace(MONITOR_TABLE, all_counts_df)

    return start_stream(
        MONITOR_TABLE,
        counts_df,
        target,
        overwrite_counts,
        interval,
        output_mode="complete",
    )
