"""Write a corpus as token ids for training, and read it back.

The output folder contains `shards/`, binary files in the `planes` format whose names sort in document order, and
`manifest/`, a Parquet table of each shard's `file`, `n_docs`, `n_ids`, `n_bytes` and `start`. The manifest is written
last, so a folder without one is incomplete. Shard writes are atomic and idempotent (a retried task writes the same
bytes to the same path), so the job tolerates executor loss at any point.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstead.llm.chunks import split_by_size, map_chunks
from loadstead.llm.frames import stored, with_running_sums
from loadstead.llm.planes import ShardLayout, ShardReader, ShardWriter
from loadstead.llm.tokenizer import ID_TYPE, SharedTokenizer
from loadstead.operators.balance import shuffle_partitions
from loadstead.sources.files import Folder
from loadstead.sources.objects import arrow_folder

_ENCODE_BATCH_BYTES = 2**22
_READ_BATCH_IDS = 2**20


def _encode_by_shard(
    tokenizer: SharedTokenizer,
    end_id: int,
    shard_ids: int,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Encode documents and yield consecutive runs as (shard index, document ids, token ids, token counts).

    A document's shard is determined by its token offset within the partition, regardless of batch boundaries.
    """
    base_offset = 0
    for chunk in chunks:
        token_ids, counts = tokenizer.encoder()(chunk["text"])
        token_ids = np.insert(token_ids, np.cumsum(counts), end_id)
        counts = counts + 1
        doc_ids = chunk["doc_id"].to_numpy()
        offsets = np.append(0, np.cumsum(counts))
        shard_indices, run_starts = np.unique(
            (base_offset + offsets[:-1]) // shard_ids, return_index=True
        )
        for shard_idx, start, stop in zip(
            shard_indices.tolist(), run_starts, [*run_starts[1:], len(counts)]
        ):
            yield shard_idx, doc_ids[start:stop], token_ids[
                offsets[start] : offsets[stop]
            ], counts[start:stop]
        base_offset += len(token_ids)


def _write_shards(
    uri: str, layout: ShardLayout, runs: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_folder(uri)
    for shard_idx, shard_runs in groupby(runs, itemgetter(0)):
        name = f"shards/{TaskContext.get().partitionId():07d}-{shard_idx:06d}.planes"
        temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
        fs.create_dir(f"{root}/_drafts")
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(temp_path, compression=None) as stream:
            shard = ShardWriter(stream, layout)
            for _, doc_ids, token_ids, counts in shard_runs:
                shard.add(doc_ids, token_ids, counts)
            shard.finish()
            n_bytes = stream.tell()
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {
                "file": [name],
                "n_docs": [shard.n_docs],
                "n_ids": [shard.n_ids],
                "n_bytes": [n_bytes],
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
    shard_ids: int = 2**27,
) -> DataFrame:
    """Encode each `text`, append `end_id`, write the tokens to a new folder in `doc_id` order, and return the manifest.

    Null or empty text is encoded as just `end_id`. Rows with duplicate ids, such as upsampled documents in a data mix,
    are all written, sorted by text. Rows with a null id cannot be ordered and are dropped. Shards hold up to roughly
    `shard_ids` tokens, and a document is never split across shards. Other columns are ignored, and empty input produces
    no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.subfolders():
        raise FileExistsError(
            f"{folder} is already in use; token files go to a new folder"
        )
    encode = partial(
        _encode_by_shard, SharedTokenizer(spark, tokenizer_file), end_id, shard_ids
    )
    write = partial(_write_shards, target.uri, layout)

    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id is not null"
    )
    sorted_docs = valid_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = "file string, n_docs bigint, n_ids bigint, n_bytes bigint"
    shards = map_chunks(
        sorted_docs,
        lambda chunks: write(encode(chunks)),
        schema,
        limit=_ENCODE_BATCH_BYTES,
    )
    manifest = with_running_sums(stored(shards, "shards"), ["file"], start="n_ids")
    manifest.withColumn("start", F.col("start") - F.col("n_ids")).write.parquet(
        f"{target.uri}/manifest"
    )
    return spark.read.parquet(f"{target.uri}/manifest")


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_folder(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            shard = ShardReader(file)
            for doc_slice in split_by_size(np.diff(shard.doc_offsets), _READ_BATCH_IDS):
                offsets = shard.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = shard.read(int(offsets[0]), int(offsets[-1]))
                byte_offsets = ((offsets - offsets[0]) * ID_TYPE.itemsize).astype(
                    np.int32
                )
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(offsets) - 1, buffers
                        ),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset), `n_tokens` and `ids` (little-endian uint32 bytes)."""
    uri = Folder(spark, folder).uri
    manifest = spark.read.parquet(f"{uri}/manifest").select("file", "start")
    # Each row represents a whole shard, so parallelism must not depend on the size of the manifest itself.
    partitioned = manifest.repartition(shuffle_partitions(manifest), "file")
    return partitioned.mapInArrow(
        partial(_read_shards, uri),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
