"""Count tokens, caching the results to avoid re-encoding a text with the same tokenizer.

The cache is an append-only Parquet table of `content_digest` and `n_tokens`, partitioned by `tokenizer_digest`.
Concurrent or retried runs may write duplicate entries, which are harmless.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.llm.chunks import iter_chunks
from loadstead.llm.frames import salted_left_join, stored, text_or_empty
from loadstead.llm.tokenizer import SharedTokenizer
from loadstead.sources.files import Folder
from loadstead.sources.staging import to_ddl, create_empty_df

_COUNT_COLUMNS = [("content_digest", "binary"), ("n_tokens", "bigint")]
_CACHE_COLUMNS = [*_COUNT_COLUMNS, ("tokenizer_digest", "string")]
_DIGEST_COLUMNS = ["tokenizer_digest", "content_digest"]


def read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read the cached token counts, or return an empty DataFrame if the cache does not exist yet."""
    if not Folder(spark, cache_path).subfolders():
        return create_empty_df(spark, _CACHE_COLUMNS)
    return spark.read.schema(to_ddl(_CACHE_COLUMNS)).parquet(cache_path)


def _count_batches(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        _, counts = tokenizer.encoder()(chunk["text"])
        yield pa.record_batch(
            {"content_digest": chunk["content_digest"], "n_tokens": counts}
        )


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, appending the counts for new texts to the cache.

    Text is normalised only in ways that cannot change its token count: null becomes the empty string, and invalid UTF-8
    bytes become replacement characters. A new vocabulary or library version changes the tokenizer digest and starts a
    new cache partition. Cache misses are identified from digests alone, so a fully cached run reads the texts only
    once. Duplicate rows and rows with a null id are counted like any other, other columns are ignored, and empty input
    gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    content = F.make_valid_utf8(text_or_empty()).cast("binary")
    hashed_docs = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.xxhash64("doc_id").alias("holder"),
        F.lit(tokenizer.digest).alias("tokenizer_digest"),
        F.unhex(F.sha2(content, 256)).alias("content_digest"),
        content.alias("text"),
    )

    def read_cache() -> DataFrame:
        return read_cached_counts(spark, cache_path).filter(
            F.col("tokenizer_digest") == tokenizer.digest
        )

    digests = stored(hashed_docs.drop("text"), "digests")
    cache_keys = digests.groupBy(*_DIGEST_COLUMNS).agg(F.min("holder").alias("holder"))
    # Fetch each cache miss from one representative row, so duplicate texts are not all shuffled to the same task.
    misses = stored(
        cache_keys.join(read_cache(), _DIGEST_COLUMNS, "left_anti").select(
            "holder", "content_digest"
        ),
        "misses",
    )
    if not misses.isEmpty():
        uncached_docs = hashed_docs.join(
            misses, misses.columns, "left_semi"
        ).dropDuplicates(misses.columns)
        new_counts = uncached_docs.select("content_digest", "text").mapInArrow(
            partial(_count_batches, tokenizer), to_ddl(_COUNT_COLUMNS)
        )
        new_counts.write.mode("append").parquet(
            f"{cache_path}/tokenizer_digest={tokenizer.digest}"
        )

    counts = (
        read_cache().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    doc_metadata = digests.select("doc_id", "n_bytes", "content_digest")
    return salted_left_join(doc_metadata, counts, ["content_digest"], ["doc_id"]).drop(
        "content_digest"
    )
