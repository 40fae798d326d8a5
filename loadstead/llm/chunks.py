"""Helpers for vectorized Python tasks that process text as UTF-8 bytes in Arrow chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2**21


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices whose total size, excluding each slice's first item, is below `limit`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    ]


def split_texts_by_size(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of roughly `limit` bytes each, without splitting individual texts."""
    return split_by_size(pc.binary_length(texts).to_numpy(), limit)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly `limit` bytes of `text` each, preserving row order."""
    for batch in batches:
        for chunk_slice in split_texts_by_size(batch["text"], limit):
            yield batch[chunk_slice]


def map_chunks(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's chunks, which contain `passthrough_cols` as bigint and `text` as binary."""
    columns = [F.col(name).cast("bigint").alias(name) for name in passthrough_cols]
    encoded_docs = docs.select(*columns, utf8_bytes(F.col("text")).alias("text"))
    return encoded_docs.mapInArrow(
        lambda batches: func(iter_chunks(batches, limit)), schema
    )


def ngram_hashes(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `ngram_size` consecutive codes. The hashes have the same unsigned dtype as `codes`."""
    bits = 8 * codes.itemsize
    multiplier = codes.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))
    num_ngrams = max(len(codes) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, codes.dtype)
    for offset in range(ngram_size):
        hashes ^= codes[offset : offset + num_ngrams]
        hashes *= multiplier
        hashes ^= hashes >> (bits // 2)
    return hashes


def concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each `(start, count)` pair."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
