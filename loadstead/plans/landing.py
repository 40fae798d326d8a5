"""Copy files from a document site, such as the hourly cost sheets, byte for byte to an object storage landing zone."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.operators.balance import input_bytes
from loadstead.operators.versions import get_latest_rows
from loadstead.schemas import SITE_FILES
from loadstead.session import make_temp_path
from loadstead.sources.objects import ObjectFolder, repartition_files
from loadstead.sources.raw import read_raw

log = logging.getLogger(__name__)

LANDING_PREFIX = "landing"
VERSION_ORDER = ("modified_at", "version_id")

# Maximum number of version ids to broadcast (about 160 MB). Sites with more files fall back to a shuffle join.
MAX_BROADCAST_IDS = 10_000_000

# An empty, "." or ".." segment could allow path traversal outside the landing folder.
_UNSAFE_SEGMENT = r"(\A|/)\.{0,2}(/|\z)"


def _get_latest_version_ids(versions: DataFrame, key_col: str) -> tuple[DataFrame, int]:
    latest_metadata = get_latest_rows(
        versions.drop("content"), [key_col], VERSION_ORDER
    )
    return latest_metadata, latest_metadata.count()


def _filter_by_version_ids(
    versions: DataFrame, latest_metadata: DataFrame, id_count: int
) -> DataFrame:
    ids = latest_metadata.select("version_id")
    return versions.join(
        F.broadcast(ids) if id_count <= MAX_BROADCAST_IDS else ids,
        "version_id",
        "left_semi",
    )


def get_latest_versions(versions: DataFrame, key_col: str) -> DataFrame:
    """Return the latest version per key, selected from metadata alone. Older versions are filtered out when scanned."""
    return _filter_by_version_ids(versions, *_get_latest_version_ids(versions, key_col))


def with_object_keys(versions: DataFrame) -> DataFrame:
    """Filter out unsafe paths and add `object_key`: the path under the landing prefix, with underscores for spaces."""
    object_key = F.concat(
        F.lit(f"{LANDING_PREFIX}/"), F.translate("file_path", " ", "_")
    )
    return versions.filter(~F.col("file_path").rlike(_UNSAFE_SEGMENT)).withColumn(
        "object_key", object_key
    )


def land_files(
    versions: DataFrame, folder: ObjectFolder, is_dealt_out: bool = False
) -> int:
    """Upsert the latest version for each object key and return the number of new or changed objects.

    Set `is_dealt_out` to avoid shuffling content already partitioned by file count and size, as by `read_drop_folder`.
    """
    keyed_df = with_object_keys(versions)
    latest_metadata, file_count = _get_latest_version_ids(keyed_df, "object_key")
    latest_df = _filter_by_version_ids(keyed_df, latest_metadata, file_count)
    written = folder.put(
        latest_df
        if is_dealt_out
        else repartition_files(latest_df, file_count, input_bytes(versions))
    )
    log.info("landed %d new or changed files", written)
    return written


def read_landed_metadata(versions: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Return the landed objects for these versions, with size and SHA-256 computed from the stored bytes."""
    latest_metadata, file_count = _get_latest_version_ids(
        with_object_keys(versions), "object_key"
    )
    keys = repartition_files(
        latest_metadata.select("object_key", "version_id", "file_path"),
        file_count,
        input_bytes(versions),
    )
    return folder.measure(keys).filter("size_bytes is not null")


def cost_file_landing(spark: SparkSession, source: str) -> DataFrame:
    """Land the site's files in a new temporary folder and return metadata for the landed objects."""
    versions = read_raw(spark, source, SITE_FILES)
    folder = ObjectFolder(spark, make_temp_path(spark, "objects"))
    land_files(versions, folder)
    return read_landed_metadata(versions, folder)
