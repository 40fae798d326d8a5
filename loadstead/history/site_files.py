"""Build a manifest of the document site's file versions to identify those that do not need copying."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.operators.joins import salted_lookup_join
from loadstead.operators.ordering import with_previous
from loadstead.operators.versions import get_earliest_rows
from loadstead.plans.landing import VERSION_ORDER
from loadstead.schemas import SITE_FILES
from loadstead.sources.raw import read_raw
from loadstead.sources.staging import materialize
from loadstead.sources.warehouse import Warehouse

MANIFEST_TABLE = "site_file_manifest"


def build_file_manifest(versions: DataFrame) -> DataFrame:
    """Return each version's size, digest, change type within its path, and earliest version with identical content.

    File content is read once, to compute the digest, and is never shuffled.
    """
    digests = materialize(
        versions.select(
            "file_path",
            *VERSION_ORDER,
            F.octet_length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("content_sha"),
        ),
        "digests",
    )
    earliest_versions = get_earliest_rows(digests, ["content_sha"], VERSION_ORDER)
    originals = earliest_versions.selectExpr("content_sha", "version_id as original")
    with_previous_sha = with_previous(
        digests, "file_path", VERSION_ORDER, "content_sha", "previous_sha"
    )
    change_kind = F.when(F.col("previous_sha").isNull(), "new").when(
        F.expr("previous_sha = content_sha"), "unchanged"
    )
    return salted_lookup_join(
        with_previous_sha, originals, ["content_sha"], probed=digests
    ).select(
        "version_id",
        "file_path",
        "size_bytes",
        "content_sha",
        change_kind.otherwise("changed").alias("change_kind"),
        F.nullif("original", "version_id").alias("same_as_version"),
    )


def site_file_changes(
    spark: SparkSession, source: str, target: Warehouse | None = None
) -> DataFrame:
    """Write and return the manifest of all file versions."""
    target = target or Warehouse.scratch(spark, MANIFEST_TABLE)
    return target.replace(
        MANIFEST_TABLE, build_file_manifest(read_raw(spark, source, SITE_FILES))
    )
