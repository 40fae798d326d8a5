"""Partition sizing and skew handling for cases that adaptive query execution (AQE) misses.

AQE balances tasks by compressed shuffle size. Duplicate rows, and narrow rows that share a key, compress so well that
AQE treats millions of them as a small partition. Operators that must keep every such row therefore count these groups
up front and set their own partition count. Neither choice affects results.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# Minimum input size that justifies a separate task.
LEAST_BYTES_PER_TASK = 2**20
# Input split size. A Parquet file cannot be split below its row groups, which are about this large.
SPLIT_BYTES = 2**27
# Minimum row count that justifies a separate task.
LEAST_ROWS_PER_TASK = 2_000


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source tables. Spark treats a table of unknown size as huge."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions, reduced for small inputs."""
    return max(
        1,
        min(
            shuffle_partitions(rows),
            math.ceil(input_bytes(rows) / LEAST_BYTES_PER_TASK),
        ),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores for expensive work such as parsing.

    The shuffle is skipped if the input is tiny or already large enough to keep the cores busy.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    return (
        rows.repartition(num_cores)
        if LEAST_BYTES_PER_TASK <= size_bytes < num_cores * SPLIT_BYTES / 2
        else rows
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed keys that exceed one task's share of rows, grouped by the number of salts they need.

    The number of hot keys is at most the shuffle partition count, and their total salt count is at most twice that.
    """

    keys: Sequence[str]
    hashes_by_salts: Mapping[int, Sequence[int]]

    @classmethod
    def of_rows(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting rows per key. Only key columns are read, and only their hashes are shuffled."""
        return cls._of_hashes(
            rows.groupBy(F.xxhash64(*keys).alias("hash")).count(), keys
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a DataFrame with a precomputed `count` per key."""
        return cls._of_hashes(
            counts.select(F.xxhash64(*keys).alias("hash"), "count"), keys
        )

    @classmethod
    def _of_hashes(cls, counts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        num_partitions = shuffle_partitions(counts)
        masked_counts = counts.withColumn(
            "hash", F.when(F.col("count") > LEAST_ROWS_PER_TASK, F.col("hash"))
        )
        # The first row is the rollup's grand total; all small keys are aggregated into another row with a null hash.
        top_counts = (
            masked_counts.rollup("hash")
            .agg(F.sum("count").alias("rows"))
            .orderBy(F.desc("rows"))
            .take(num_partitions + 2)
        )
        hashes_by_salts = defaultdict(list)
        for key_hash, row_count in top_counts:
            tasks_needed = row_count / max(
                top_counts[0].rows / num_partitions, LEAST_ROWS_PER_TASK
            )
            if key_hash is not None and tasks_needed > 1:
                hashes_by_salts[2 ** math.ceil(math.log2(tasks_needed))].append(
                    key_hash
                )
        return cls(keys, hashes_by_salts)

    def __bool__(self) -> bool:
        return bool(self.hashes_by_salts)

    def salts(self) -> Column:
        """Return the number of salts for each row's key, or 1 if the key is not hot."""
        cases = [
            F.when(F.xxhash64(*self.keys).isin(hashes), num_salts)
            for num_salts, hashes in self.hashes_by_salts.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def salted(
        self, rows: DataFrame, other_df: DataFrame, name: str = SALT
    ) -> tuple[DataFrame, DataFrame]:
        """Add a salt column to both join sides: each of `rows` gets one salt, and `other_df` is replicated per salt.

        The salt is derived from the input partition id, so a retried task sends its rows to the same partitions.
        """
        return (
            rows.withColumn(name, F.pmod(F.spark_partition_id(), self.salts())),
            other_df.withColumn(
                name, F.explode(F.sequence(F.lit(0), self.salts() - 1))
            ),
        )
