"""Incremental load logic that selects the rows to insert into an append-only target.

Incoming rows carry their run timestamp in `insert_date`. A DataFrame containing several runs is processed in a
single pass, with the same result as processing the runs sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstead.functions.clock import is_in_timestamps, time_literal
from loadstead.functions.fingerprint import pack_fingerprint, unpack_fingerprint
from loadstead.operators import bloom
from loadstead.operators.balance import (
    LEAST_ROWS_PER_TASK,
    HotKeys,
    input_bytes,
    task_count,
)
from loadstead.operators.frames import collect_small, union_by_name
from loadstead.operators.joins import (
    BROADCAST_BLOCKS,
    BROADCAST_KEYS,
    lookup_join,
    hot_key_lookup_join,
)
from loadstead.operators.versions import get_earliest_rows
from loadstead.schemas import INSERT_DATE
from loadstead.sources.staging import materialize

COPIES_PER_TASK = 50_000
# Key stats of this size (about 100,000 fingerprints) approach Spark's default broadcast threshold. Joining a larger
# table would shuffle every incoming row.
LARGE_CENSUS_BYTES = 2**22


def compute_key_stats(runs: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return `count`, `first_seen` and `last_seen` for each incoming key, plus `first_run` if the key is new.

    Keys are encoded with `pack_fingerprint`. Only the target's key column is read, and only keys are shuffled.
    """
    combined = union_by_name(
        [runs.select(key, INSERT_DATE), stored.select(key)]
    ).withColumn(key, pack_fingerprint(key))
    key_stats = combined.groupBy(key).agg(
        F.when(F.bool_and(F.col(INSERT_DATE).isNotNull()), F.min(INSERT_DATE)).alias(
            "first_run"
        ),
        F.count(INSERT_DATE).alias("count"),
        F.min(INSERT_DATE).alias("first_seen"),
        F.max(INSERT_DATE).alias("last_seen"),
    )
    return key_stats.filter(F.col("count") > 0)


def _bloom_prefilter(
    runs: DataFrame, key_stats: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass a Bloom filter of (new key, first run) pairs, and the false positive pairs.

    Each key is probed with every run in which it may have rows to exclude, so no false positive is missed.
    """
    run_time = F.col(INSERT_DATE)
    first_run = F.col("first_run")
    new_keys = key_stats.filter(first_run.isNotNull())
    counts_by_run = dict(collect_small(new_keys.groupBy(first_run).count(), "runs"))
    num_blocks = min(
        bloom.required_blocks(sum(counts_by_run.values())), BROADCAST_BLOCKS
    )
    hashes = new_keys.select(F.xxhash64(key, first_run).alias("_hash"))
    bloom_df = F.broadcast(
        materialize(bloom.build_filter(hashes, "_hash", num_blocks), "filter")
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        # Wrap the columns in a struct to avoid name collisions with the filter. Renaming them all instead would
        # stall query planning for wide fingerprinted rows.
        hashed = df.select(
            F.struct("*").alias("_row"), F.xxhash64(key, run_time).alias("_hash")
        )
        return (
            bloom.probe_filter(hashed, "_hash", bloom_df, num_blocks, "_maybe")
            .filter("_maybe")
            .select("_row.*")
        )

    run_times = F.array(*map(time_literal, counts_by_run)).cast("array<timestamp_ntz>")
    resent = key_stats.filter("not first_run <=> last_seen").withColumn(
        INSERT_DATE, F.explode(run_times)
    )
    excluded = resent.filter(
        run_time.between(F.col("first_seen"), F.col("last_seen"))
        & ~run_time.eqNullSafe(first_run)
    )
    false_positives = materialize(
        apply_filter(excluded.select(key, run_time)), "false-alarms"
    )
    return (
        apply_filter(runs.filter(is_in_timestamps(INSERT_DATE, counts_by_run))),
        false_positives,
    )


def new_rows(runs: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows, including duplicates, whose string key is in neither the target nor an earlier run.

    The key stats are materialized so that Spark knows their size and can broadcast them if small. If they are large,
    a Bloom filter is broadcast with the exact list of its false positives. Either way, rows are filtered during the
    scan. Rows that pass the filter are shuffled only if that list is also too large to broadcast.
    """
    key_stats = materialize(compute_key_stats(runs, stored, key), "keys").withColumn(
        key, unpack_fingerprint(key)
    )
    if input_bytes(key_stats) >= LARGE_CENSUS_BYTES:
        runs, false_positives = _bloom_prefilter(runs, key_stats, key)
        if false_positives.count() <= BROADCAST_KEYS:
            return lookup_join(
                runs, F.broadcast(false_positives), [key, INSERT_DATE], "left_anti"
            )
    new_keys = key_stats.filter("first_run is not null").select(key, "first_run")
    in_first_run = F.col(INSERT_DATE) == F.col("first_run")
    return hot_key_lookup_join(
        runs, new_keys, HotKeys.of_counts(key_stats, [key]), "left_semi", in_first_run
    )


def new_rows_once(runs: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return one row for each key missing from the target, taken from the earliest run that contains it."""
    earliest = get_earliest_rows(runs, [key], [INSERT_DATE])
    return earliest.join(stored.select(key).distinct(), key, "left_anti").select(
        *runs.columns
    )


def _explode_copies(counts: DataFrame, line: Sequence[str]) -> DataFrame:
    """Explode each line into one row per `copy_no`, from `_held` + 1 through `_brought`.

    Copies are generated in chunks, so a heavily duplicated line is never processed by a single task.
    """
    chunk_starts = F.sequence(F.col("_held") + 1, "_brought", F.lit(COPIES_PER_TASK))
    chunks = counts.filter("_brought > _held").withColumn(
        "_first", F.explode(chunk_starts)
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (COPIES_PER_TASK - 1), "_brought")
    )
    # Chunks are small until exploded, so AQE must not coalesce these partitions based on their size.
    repartitioned = chunks.repartition(task_count(counts), *line, "_first")
    return repartitioned.select(
        *line, F.explode(copy_numbers).alias("copy_no"), INSERT_DATE
    )


def surplus_copies(run: DataFrame, stored: DataFrame, line: Sequence[str]) -> DataFrame:
    """Return one run's copies of each line in excess of the target's count. Lines are counted before the shuffle."""
    combined = union_by_name([run.select(*line, INSERT_DATE), stored.select(*line)])
    counts = combined.groupBy(*line).agg(
        F.count(INSERT_DATE).alias("_brought"),
        F.count_if(F.col(INSERT_DATE).isNull()).alias("_held"),
        F.max(INSERT_DATE).alias(INSERT_DATE),
    )
    return _explode_copies(counts, line)


def surplus_copies_of_runs(
    runs: DataFrame, stored: DataFrame, line: Sequence[str]
) -> DataFrame:
    """Return the copies of each line in excess of its highest count in the target or any earlier run."""
    combined = union_by_name([runs.select(*line, INSERT_DATE), stored.select(*line)])
    counts = combined.groupBy(*line, INSERT_DATE).agg(F.count("*").alias("_brought"))
    window = Window.partitionBy(*line).orderBy(F.asc_nulls_first(INSERT_DATE))
    previous_max = F.max("_brought").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    compared = counts.withColumn("_held", F.coalesce(previous_max, F.lit(0)))
    return _explode_copies(compared.filter(F.col(INSERT_DATE).isNotNull()), line)
