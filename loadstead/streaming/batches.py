"""Streaming file sources and exactly-once micro-batch writes to the warehouse.

The jobs must not drop late rows, so a watermark cannot be used to bound a state store. State is kept in
warehouse tables instead, where it is columnar, shared with the batch jobs and easy to inspect.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadstead.functions.clock import to_utc_time
from loadstead.schemas import RawTable
from loadstead.sources.files import Folder
from loadstead.sources.staging import to_ddl
from loadstead.sources.warehouse import Transaction, Warehouse, stream_mark

log = logging.getLogger(__name__)

# By default Spark ignores files more than a week older than the newest one, which could skip late-arriving copies.
_INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    "maxFilesPerTrigger": 10_000,
    "maxFileAge": "36500d",
}

# Spark reads a missing column as null unless it has a default. These sentinel defaults never occur in real data.
_NULL_SENTINELS = {
    "string": "'absent-4f1d7c0e9b6a4d52a3e8c5b7f0916d2e'",
    "bigint": "-9223371954618307429L",
    "date": "date '+4711023-05-17'",
    "timestamp_ntz": "timestamp_ntz '+247110-05-17 04:03:02.010203'",
}


def arriving(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    """Read the Parquet files under a folder as a stream with the table's declared schema.

    The batch fails if a file is missing a column that the job uses.
    """
    Folder(spark, folder).warn_of_hidden_files()
    schema = StructType.fromDDL(to_ddl(table.dtypes))
    columns = []
    for name, dtype in table.dtypes:
        schema[name].metadata["EXISTS_DEFAULT"] = _NULL_SENTINELS[dtype]
        error = F.raise_error(
            F.concat("_metadata.file_path", F.lit(f" lacks the column {name}"))
        )
        columns.append(
            F.when(F.col(name) == F.expr(_NULL_SENTINELS[dtype]), error)
            .otherwise(F.col(name))
            .alias(name)
        )
    return (
        spark.readStream.schema(schema)
        .options(**_INBOX_OPTIONS)
        .parquet(folder)
        .select(*columns)
    )


def arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files under a folder as a stream of lines with `file_name`, `arrived_at` and `payload`."""
    Folder(spark, folder).warn_of_hidden_files()
    return (
        spark.readStream.options(**_INBOX_OPTIONS)
        .text(folder, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            to_utc_time("_metadata.file_modification_time").alias("arrived_at"),
            F.col("value").alias("payload"),
        )
    )


def start_stream(
    name: str,
    df: DataFrame,
    target: Warehouse,
    apply_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the named stream. It processes the available data and stops, or triggers every `interval`.

    Spark replays a batch if it stopped before checkpointing its progress. The batch id is committed in the same
    transaction as the data, so a replay of an already committed batch is detected and skipped.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so a stream with a new checkpoint is not mistaken for a replay.
        mark_key = f"{name}/{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with target.transaction() as transaction:
            last_batch_id = transaction.mark(mark_key)
            is_replay = last_batch_id is not None and batch_id <= last_batch_id
            if not is_replay:
                apply_batch(batch_df, transaction)
                transaction.set_mark(mark_key, batch_id)
                for table in transaction.changed_tables():
                    transaction.set_mark(stream_mark(table), name)
            elif output_mode != "append":
                # A streaming aggregation only updates its state store when its output is computed.
                batch_df.write.format("noop").mode("append").save()
        log.info(
            "stream %s: batch %d %s",
            name,
            batch_id,
            "was already stored" if is_replay else "is stored",
        )

    writer = df.writeStream.outputMode(output_mode).foreachBatch(apply_batch_once)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{target.root}/streams/{name}").start()
