"""Small metadata files on any file system accessible through the session's Hadoop configuration."""

import json
import logging
import re
import uuid
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Non-data files that writers create: markers, checksums and temporary output.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(common_)?metadata|\..*\.crc"
)
_RECORD = "record.json"
_EPOCH = datetime(1970, 1, 1)


@cache
def _get_java_class(jvm, name: str):
    return getattr(jvm, name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


class Folder:
    """A directory that supports publishing immutable, write-once records."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = _get_java_class(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def subfolders(self) -> dict[str, datetime]:
        """Return the UTC modification time of each immediate subdirectory, keyed by name."""
        children = (
            self._system.listStatus(self._path(""))
            if self._system.exists(self._path(""))
            else []
        )
        return {
            child.getPath().getName(): _EPOCH
            + timedelta(milliseconds=child.getModificationTime())
            for child in children
            if child.isDirectory()
        }

    def warn_of_hidden_files(self) -> None:
        """Warn about files and directories that Spark's readers skip because their names start with "_" or "."."""
        pattern = escape_glob(self.uri)
        while len(self._system.globStatus(self._path_class(f"{pattern}/*")) or []):
            # Hadoop's local file system already hides checksum files, so few matches are fetched from the JVM.
            for entry in (
                self._system.globStatus(self._path_class(f"{pattern}/[_.]*")) or []
            ):
                if not _METADATA_FILE_PATTERN.fullmatch(entry.getPath().getName()):
                    log.warning(
                        "%s is not read, because of how its name starts; rename it",
                        entry.getPath().toString(),
                    )
            pattern += "/[^_.]*"

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created during the current run."""
        if not self._system.delete(self._path(""), True) and self._system.exists(
            self._path("")
        ):
            raise OSError(f"{self.uri} could not be removed")

    def has_record(self, name: str) -> bool:
        """Return whether a record has been published under `name`."""
        return self._system.exists(self._path(f"{name}/{_RECORD}"))

    def read_record(self, name: str) -> dict:
        """Read the record published under `name`."""
        return self._read(name)["record"]

    def publish_record(self, name: str, record: dict) -> bool:
        """Publish a record unless `name` already exists, and return whether it was published.

        The record is written to a temporary directory, which is then renamed. A rename never replaces a non-empty
        directory, so exactly one concurrent writer succeeds and readers never see a partial record.
        """
        writer_id = uuid.uuid4().hex
        temp_dir = f"_drafts/{writer_id}"
        stream = self._system.create(self._path(f"{temp_dir}/{_RECORD}"), False)
        try:
            stream.write(json.dumps({"writer": writer_id, "record": record}).encode())
        finally:
            stream.close()
        self._system.rename(self._path(temp_dir), self._path(name))
        return self._read(name)["writer"] == writer_id

    def _read(self, name: str) -> dict:
        stream = self._system.open(self._path(f"{name}/{_RECORD}"))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
