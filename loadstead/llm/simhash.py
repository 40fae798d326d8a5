"""Group near-duplicate documents by SimHash, generating candidate pairs with the pigeonring principle.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
Arrange a fingerprint's m segments in a ring. If two fingerprints differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + 1 the chain's first
segment matches exactly, so it serves as a join key, and the longer chains prune the candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadstead.functions.columns import quoted
from loadstead.llm.chunks import map_chunks
from loadstead.llm.frames import salted_left_join, stored, deduplicate_by_id
from loadstead.operators.components import connected_components
from loadstead.operators.frames import union_by_name

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 7
_SHINGLES_PER_BATCH = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fingerprint_chunks(
    shingle_words: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in the XXH64 hash of more than half the word shingles, after ASCII lowercasing. A text
    shorter than `shingle_words` words is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    return map_chunks(
        docs,
        partial(_fingerprint_chunks, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


@dataclass(frozen=True)
class _Ring:
    """The `width` bits that may still differ within a bucket, split into `distance + 1` segments."""

    width: int
    distance: int

    @property
    def segments(self) -> int:
        return self.distance + 1

    @property
    def segment_bits(self) -> int:
        return -(-self.width // self.segments)

    @property
    def inner(self) -> "_Ring":
        """The ring over the bits that remain after one segment matches exactly."""
        return _Ring(self.distance * self.segment_bits, self.distance)

    def _first(self, bits: Column, n_segments: int) -> Column:
        n_bits = n_segments * self.segment_bits
        return bits if n_bits >= BITS else bits.bitwiseAND(F.lit((1 << n_bits) - 1))

    def chains(self) -> Column:
        """Generate one row per starting segment, with its `bucket` key and the `rest` of the segments in ring order."""
        shifts = [i * self.segment_bits for i in range(self.segments)]
        segment_values = [
            self._first(F.shiftrightunsigned("rest", shift), 1) for shift in shifts
        ]
        chains = []
        for start in range(self.segments):
            shifted_segments = map(
                F.shiftleft,
                segment_values[start + 1 :] + segment_values[:start],
                shifts,
            )
            remaining_bits = reduce(
                Column.bitwiseOR, shifted_segments, F.lit(0).cast("bigint")
            )
            bucket = F.xxhash64("bucket", F.lit(start), segment_values[start])
            chains.append(
                F.struct(bucket.alias("bucket"), remaining_bits.alias("rest"))
            )
        return F.inline(F.array(*chains))

    def is_viable(self, diff_bits: Column) -> Column:
        """Check that every partial chain is within its distance bound, given the XOR of the bits after the start."""
        conditions = (
            F.bit_count(self._first(diff_bits, length - 1))
            <= length * self.distance // self.segments
            for length in range(2, self.segments)
        )
        return reduce(and_, conditions, F.lit(True))


def _find_pairs_in_buckets(bucketed: DataFrame, ring: _Ring) -> DataFrame:
    def xor_columns(name: str) -> Column:
        return F.col(f"low.{name}").bitwiseXOR(F.col(f"high.{name}"))

    is_candidate = F.expr(
        "low.bucket = high.bucket and low.doc_id < high.doc_id"
    ) & ring.is_viable(xor_columns("rest"))
    is_within_distance = F.bit_count(xor_columns("fingerprint")) <= ring.distance
    pairs = bucketed.alias("low").join(
        bucketed.alias("high"), is_candidate & is_within_distance
    )
    return pairs.selectExpr("low.doc_id as low_id", "high.doc_id as high_id")


def find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = 2, max_bucket_rows: int = 512
) -> DataFrame:
    """Given distinct fingerprints, return `low_id` and `high_id` for all pairs within Hamming distance `max_distance`.

    Buckets larger than `max_bucket_rows` are split instead of self-joined. Their rows share one segment, so the
    pigeonring principle is applied recursively to the remaining bits. This misses no pairs and bounds the work per row,
    both in dense clusters and in a corpus so large that every bucket is full. The result may contain duplicate pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    ring, pair_dfs = _Ring(BITS, max_distance), []
    bucketed = distinct_fingerprints.selectExpr(
        "doc_id", "fingerprint", "0L as bucket", "fingerprint as rest"
    )
    while True:
        bucketed = bucketed.select("doc_id", "fingerprint", ring.chains())
        hot_buckets = stored(
            bucketed.groupBy("bucket").count().filter(F.col("count") > max_bucket_rows),
            "crowded-buckets",
        )
        if hot_buckets.isEmpty() or ring.inner.width >= ring.width:
            return union_by_name([*pair_dfs, _find_pairs_in_buckets(bucketed, ring)])
        with_counts = stored(
            salted_left_join(bucketed, hot_buckets, ["bucket"], ["doc_id"]), "buckets"
        )
        pair_dfs.append(
            _find_pairs_in_buckets(with_counts.filter("count is null"), ring)
        )
        bucketed = with_counts.filter("count is not null")
        ring = ring.inner


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are deduplicated before the search, so exact duplicates add no pairs. Null and blank texts share
    fingerprint zero and form one group. Ids are deduplicated with `deduplicate_by_id`, other columns are ignored, and
    empty input gives an empty result.
    """
    fingerprints = stored(
        compute_fingerprints(
            deduplicate_by_id(docs.select("doc_id", "text")), shingle_words
        ),
        "fingerprints",
    )
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "doc_id")
    groups = distinct.join(components, "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return salted_left_join(fingerprints, groups, ["fingerprint"], ["doc_id"])


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group from `group_near_duplicates`: the document with the smallest id, with all its columns."""
    corpus = deduplicate_by_id(docs)
    representatives = group_near_duplicates(corpus, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    return corpus.join(representatives.select("doc_id"), "doc_id", "left_semi").select(
        *map(quoted, docs.columns)
    )
