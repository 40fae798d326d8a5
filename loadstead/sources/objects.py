"""Binary objects in a directory or bucket. Spark has no sink for raw bytes, so tasks write them through Arrow."""

import errno
import hashlib
import logging
import math
import posixpath
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.operators.frames import create_small_df, union_by_name
from loadstead.sources.files import Folder
from loadstead.sources.staging import materialize

log = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bounds on the average number of files and bytes that a task reads or writes.
FILES_PER_TASK = 1_000
BYTES_PER_TASK = 2**26

# Object stores with atomic uploads.
_ATOMIC_UPLOAD_FILESYSTEMS = ("s3", "gcs")

# Errors for keys that are valid in a bucket but not on a file system: name too long, or a file/directory conflict.
_INVALID_PATH_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.ENOTEMPTY,
)


def arrow_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop file or directory URI to an Arrow file system and path, for use on executors."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def repartition_files(
    files_df: DataFrame, num_files: int, total_bytes: int
) -> DataFrame:
    """Repartition a file listing to use all cores and limit the average files and bytes per task."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism,
        math.ceil(num_files / FILES_PER_TASK),
        math.ceil(total_bytes / BYTES_PER_TASK),
    )
    return files_df.repartition(max(1, min(num_files, num_tasks)))


def _is_invalid_path_error(error: Exception) -> bool:
    return (
        isinstance(error, pa.ArrowInvalid)
        or getattr(error, "errno", None) in _INVALID_PATH_ERRNOS
    )


class _ObjectStoreClient:
    """A per-task object store client. Objects whose keys are not valid paths are stored under `_by_digest/`."""

    def __init__(self, uri: str):
        self.system, self.root = arrow_folder(uri)
        self.diverted = 0

    def _places(self, key: str) -> tuple[str, str]:
        return (
            f"{self.root}/{key}",
            f"{self.root}/_by_digest/{hashlib.sha256(key.encode()).hexdigest()}",
        )

    def get(self, key: str) -> bytes | None:
        for path in self._places(key):
            try:
                if self.system.get_file_info(path).is_file:
                    with self.system.open_input_file(path) as file:
                        return file.read()
            except (OSError, pa.ArrowInvalid) as error:
                if not _is_invalid_path_error(error):
                    raise
        return None

    def put(self, key: str, content: bytes) -> None:
        path, fallback_path = self._places(key)
        if self.system.type_name in _ATOMIC_UPLOAD_FILESYSTEMS:
            self._write(path, content)
            return
        temp_path = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        self.system.create_dir(posixpath.dirname(temp_path))
        self._write(temp_path, content)
        try:
            self._move(temp_path, path)
        except (OSError, pa.ArrowInvalid) as error:
            if not _is_invalid_path_error(error):
                raise
            self._move(temp_path, fallback_path)
            self.diverted += 1

    def _write(self, path: str, content: bytes) -> None:
        with self.system.open_output_stream(path, compression=None) as stream:
            stream.write(content)

    def _move(self, source_path: str, target_path: str) -> None:
        self.system.create_dir(posixpath.dirname(target_path))
        self.system.move(source_path, target_path)


def _put_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client, num_written = _ObjectStoreClient(uri), 0
    for batch in batches:
        for key, content in zip(
            batch["object_key"].to_pylist(), batch["content"].to_pylist()
        ):
            if client.get(key) != content:
                client.put(key, content)
                num_written += 1
    yield pa.record_batch({"written": [num_written], "diverted": [client.diverted]})


def _checksum_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = _ObjectStoreClient(uri)
    for batch in batches:
        sizes, digests = [], []
        for content in map(client.get, batch["object_key"].to_pylist()):
            sizes.append(None if content is None else len(content))
            digests.append(
                None if content is None else hashlib.sha256(content).hexdigest()
            )
        batch_with_sizes = batch.append_column(
            "size_bytes", pa.array(sizes, pa.int64())
        )
        yield batch_with_sizes.append_column(
            "content_sha", pa.array(digests, pa.string())
        )


class ObjectFolder:
    """Objects addressed by keys relative to a root directory. Callers must validate keys against path traversal."""

    def __init__(self, spark: SparkSession, root: str):
        self.uri = Folder(spark, root).uri

    def put(self, objects_df: DataFrame) -> int:
        """Store each row's `content` under its `object_key` and return the number of objects written.

        Each object is written atomically and unchanged objects are skipped, so tasks and jobs are safe to retry.
        """
        put_fn = partial(_put_batches, self.uri)
        counts_df = objects_df.select("object_key", "content").mapInArrow(
            put_fn, "written bigint, diverted bigint"
        )
        num_written, num_fallbacks = counts_df.agg(
            F.sum("written"), F.sum("diverted")
        ).first()
        if num_fallbacks:
            log.warning(
                "%d keys cannot be paths in %s, and are stored under _by_digest/",
                num_fallbacks,
                self.uri,
            )
        return num_written or 0

    def measure(self, keys_df: DataFrame) -> DataFrame:
        """Read the object at each `object_key` and add `size_bytes` and `content_sha`, both null if it is missing."""
        schema = f"{keys_df.schema.toDDL()}, size_bytes bigint, content_sha string"
        return keys_df.mapInArrow(partial(_checksum_batches, self.uri), schema)


_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, size bigint, modified_at timestamp_ntz"
)


def _list_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = arrow_folder(uri)
    for folder in (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ):
        listing = filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root, folder))
        )
        entries = [
            entry
            for entry in listing
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        ]
        yield pa.record_batch(
            {
                "file_path": pa.array(
                    [posixpath.join(folder, entry.base_name) for entry in entries],
                    pa.string(),
                ),
                "is_folder": pa.array(
                    [not entry.is_file for entry in entries], pa.bool_()
                ),
                "size": pa.array([entry.size for entry in entries], pa.int64()),
                "modified_at": pa.array(
                    [(entry.mtime_ns or 0) // 1000 for entry in entries],
                    pa.timestamp("us"),
                ),
            }
        )


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List files recursively on the executors, one directory level at a time."""
    dirs_df = create_small_df(spark, [[""]], "file_path string")
    num_dirs = 1
    listings = []
    while num_dirs:
        entries_df = repartition_files(dirs_df, num_dirs, 0).mapInArrow(
            partial(_list_batches, uri), _LISTING_SCHEMA
        )
        listings.append(materialize(entries_df, "files"))
        dirs_df = listings[-1].filter("is_folder").select("file_path")
        num_dirs = dirs_df.count()
    return union_by_name(listings).filter("not is_folder")


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a directory, such as a synced document site, using the raw `site_files` schema.

    Spark's built-in file source would skip empty files and names that start with "." or "_". Files are opened only
    if the `content` column is used.
    """
    uri = Folder(spark, folder).uri

    @F.arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        filesystem, root = arrow_folder(uri)
        contents = []
        for path in paths.to_pylist():
            with filesystem.open_input_file(f"{root}/{path}") as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    files_df = _list_files(spark, uri)
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum("size")).first()
    return repartition_files(files_df, num_files, total_bytes or 0).select(
        F.xxhash64("file_path", "modified_at").alias("version_id"),
        "file_path",
        "modified_at",
        read_content("file_path").alias("content"),
    )
