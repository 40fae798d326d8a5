"""Lossless CSV exports that atomically replace the previous export."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from loadstead.sources.journal import Journal
from loadstead.sources.staging import to_ddl
from loadstead.sources.store import TableNotFoundError, WriteConflictError

# RFC 4180 in UTF-8: quotes are doubled, a null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport:
    """A directory of versioned CSV exports, with a journal that tracks the current version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._journal = Journal(spark, f"{self.root}/journal")

    def replace(self, rows: DataFrame, folder_per: str) -> None:
        """Write a new export partitioned by the `folder_per` column. File names sort in DataFrame partition order."""
        version, _ = self._journal.latest()
        export_dir = f"export-{version + 1:06d}-{uuid.uuid4().hex}"
        rows.write.partitionBy(folder_per).options(**_CSV_OPTIONS).csv(
            f"{self.root}/{export_dir}"
        )
        if not self._journal.add(
            version + 1, {"folder": export_dir, "schema": to_ddl(rows.dtypes)}
        ):
            raise WriteConflictError(f"another export to {self.root} finished first")

    def _current(self) -> dict:
        _, record = self._journal.latest()
        if not record:
            raise TableNotFoundError(f"nothing has been exported to {self.root}")
        return record

    def folder(self) -> str:
        """Return the path of the current export."""
        return f"{self.root}/{self._current()['folder']}"

    def read(self) -> DataFrame:
        """Read the current export."""
        current = self._current()
        # Spark reads both quoted and unquoted empty fields as null by default. A random null marker preserves "".
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "nullValue": uuid.uuid4().hex,
            "mode": "FAILFAST",
        }
        return (
            self.spark.read.schema(current["schema"])
            .options(**options)
            .csv(f"{self.root}/{current['folder']}")
        )
