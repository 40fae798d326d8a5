"""Stage DataFrames in new Parquet directories so the data survives executor loss."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadstead.functions.columns import quoted
from loadstead.session import make_temp_path
from loadstead.sources.files import Folder

# Ordered (name, type) pairs, as in `DataFrame.dtypes`.
Columns = Sequence[tuple[str, str]]

# Partition column for staged writes. Values are numbers or labels made of letters, digits, "-" and "_".
SEGMENT = "segment"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are optimized away."""
    null_exprs = [f"cast(null as {dtype}) as {quoted(name)}" for name, dtype in columns]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def read_folders(
    spark: SparkSession, columns: Columns, paths: Iterable[str]
) -> DataFrame:
    """Read zero or more Parquet directories. Fails if any directory is missing."""
    paths = list(paths)
    return (
        spark.read.schema(to_ddl(columns)).parquet(*paths)
        if paths
        else create_empty_df(spark, columns)
    )


@dataclass(frozen=True)
class Staged:
    """A dataset that is fully written but not yet committed to a table. It is empty if `folder` is None."""

    spark: SparkSession
    columns: Columns
    folder: str | None = None

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return read_folders(
            self.spark, self.columns, [self.folder] if self.folder else []
        )

    def only(self, column_names: Iterable[str]) -> "Staged":
        """Return a projection that reads only the given columns from the same files."""
        dtypes = dict(self.columns)
        return Staged(
            self.spark, [(name, dtypes[name]) for name in column_names], self.folder
        )


def stage(df: DataFrame, folder: str) -> Staged:
    """Write the DataFrame as Parquet to `folder`, which must not already exist."""
    df.write.parquet(folder)
    return Staged(df.sparkSession, df.dtypes, folder)


def stage_segments(df: DataFrame, folder: str) -> dict[str, Staged]:
    """Write the DataFrame in a single pass, partitioned by the segment column.

    Returns a defaultdict of the non-empty segments. Looking up any other segment gives an empty `Staged`.
    """
    spark, prefix = df.sparkSession, f"{SEGMENT}="
    df.write.partitionBy(SEGMENT).parquet(folder)
    columns = [column for column in df.dtypes if column[0] != SEGMENT]
    segments = defaultdict(lambda: Staged(spark, columns))
    for name in Folder(spark, folder).subfolders():
        if name.startswith(prefix):
            segments[name.removeprefix(prefix)] = Staged(
                spark, columns, f"{folder}/{name}"
            )
    return segments


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to the shared temporary directory and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint and gives downstream joins accurate size statistics.
    """
    return stage(df, make_temp_path(df.sparkSession, label)).read()
