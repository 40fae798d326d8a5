import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadstead.llm import tokenizer as tokenizer_module
from loadstead.llm.planes import ShardLayout, ShardReader, ShardWriter
from loadstead.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    document_token_counts,
    token_file_export,
)
from loadstead.llm.token_counts import read_cached_counts, count_tokens
from loadstead.llm.token_files import read_token_files, write_token_files
from loadstead.llm.tokenizer import SharedTokenizer, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000'.,!-_1aZéß漢😀\x00—",
    "  ",
    "'s",
    "'ll",
    "the",
    "42",
]


@pytest.fixture(scope="module")
def byte_ids():
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def piece_ids():
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(COUNTING_TOKENIZER)
    )
    return lambda text: reference_tokenizer.encode(text or "")


@pytest.fixture(scope="module")
def piecewise(spark):
    return SharedTokenizer(spark, tokenizer_path(TRAINING_TOKENIZER)).encoder()


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
            "".join
        ),
        max_size=6,
    )
)
@hypothesis_settings(max_examples=1500, deadline=None)
def test_piecewise_encoding_matches_reference_tokenizer(piecewise, byte_ids, texts):
    ids, counts = piecewise(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    )
    assert counts.tolist() == [len(byte_ids(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in byte_ids(text)]


def test_cache_eviction_does_not_change_token_ids(piecewise, byte_ids, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "REMEMBERED_PIECES", 50)
    for text in (generate_text(seed, 200, vocabulary=300) for seed in range(4)):
        assert piecewise(pa.array([text.encode()]))[0].tolist() == byte_ids(text)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, piece_ids, byte_ids
):
    def assert_counts(
        rows: list, tokenizer_name: str, encode, expected_cache_size: int
    ) -> None:
        counts_df = count_tokens(
            documents(spark, rows), tokenizer_path(tokenizer_name), str(tmp_path)
        )
        assert_same_rows(
            counts_df,
            [(n, len((text or "").encode()), len(encode(text))) for n, text in rows],
        )
        assert read_cached_counts(spark, str(tmp_path)).count() == expected_cache_size

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000), *["a copy"] * 40]),
        (None, "a copy"),
        (3, "one"),
        (None, "new"),
    ]
    distinct_count = len({text or "" for _, text in rows})
    assert_counts([], COUNTING_TOKENIZER, piece_ids, 0)
    assert_counts(rows, COUNTING_TOKENIZER, piece_ids, distinct_count)
    assert_counts(
        [(1, "a copy"), (2, "not seen before")],
        COUNTING_TOKENIZER,
        piece_ids,
        distinct_count + 1,
    )
    cache_files = set(tmp_path.rglob("*.parquet"))
    assert_counts(rows, COUNTING_TOKENIZER, piece_ids, distinct_count + 1)
    assert set(tmp_path.rglob("*.parquet")) == cache_files
    assert_counts(rows, TRAINING_TOKENIZER, byte_ids, 2 * distinct_count + 1)


def test_token_counts_match_reference_tokenizer(spark, sample, piece_ids):
    docs = table(sample, "documents")
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), len(piece_ids(doc["text"])))
        for doc in docs
    ]
    assert_same_rows(
        document_token_counts(spark, sample), [(*row, row[2] > 4096) for row in counts]
    )


@given(
    st.lists(
        st.lists(
            st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=40
        ),
        max_size=6,
    ),
    st.builds(ShardLayout, st.integers(1, 33), st.sampled_from([1, 8])),
    st.data(),
)
@hypothesis_settings(deadline=None)
def test_any_shard_range_round_trips(docs, layout, data):
    stream = pa.BufferOutputStream()
    tokens = [token for ids in docs for token in ids]
    writer = ShardWriter(stream, layout)
    for index, ids in enumerate(docs):
        writer.add(
            np.array([index - 2]), np.array(ids, np.uint32), np.array([len(ids)])
        )
    writer.finish()

    reader = ShardReader(pa.BufferReader(stream.getvalue()))
    assert reader.doc_ids.tolist() == list(range(-2, len(docs) - 2))
    assert reader.doc_offsets.tolist() == list(accumulate(map(len, docs), initial=0))
    start = data.draw(st.integers(0, len(tokens)))
    stop = data.draw(st.integers(start, len(tokens)))
    assert (
        reader.read(0, len(tokens)).tolist() == tokens
        and reader.read(start, stop).tolist() == tokens[start:stop]
    )


def test_rejects_truncated_shard():
    stream = pa.BufferOutputStream()
    ShardWriter(stream, ShardLayout()).finish()
    with pytest.raises(ValueError, match="cut off"):
        ShardReader(pa.BufferReader(stream.getvalue()[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_contain_all_rows_in_id_order(
    spark, tmp_path, as_if_large, byte_ids, plane_bits
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, 80) for n in range(60)),
    ]
    rows = [*enumerate(texts, -3), (5, "twice"), (5, "twice")]
    docs = documents(spark, [*reversed(rows), (None, "without an id")])
    folder = str(tmp_path / "token files")
    manifest = write_token_files(
        docs,
        folder,
        tokenizer_path(TRAINING_TOKENIZER),
        2,
        ShardLayout(1000, plane_bits),
        600,
    )

    expected = [
        (n, [*byte_ids(text), 2])
        for n, text in sorted(rows, key=lambda row: (row[0], row[1] or ""))
    ]
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    actual = sorted(read_token_files(spark, folder).collect())
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (n, offset, len(ids), ids) for (n, ids), offset in zip(expected, offsets)
    ]

    files = sorted(Path(folder, "shards").iterdir())
    assert len(files) == manifest.count() > 3
    shard_tokens = [
        ShardReader(pa.BufferReader(file.read_bytes())).read(0, 10**6) for file in files
    ]
    assert np.concatenate(shard_tokens).tolist() == [
        token for _, ids in expected for token in ids
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, tokenizer_path(TRAINING_TOKENIZER), 2)


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(TRAINING_TOKENIZER), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_export_matches_reference_tokenizer(spark, sample, byte_ids):
    expected, offset = [], 0
    for doc in sorted(table(sample, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*byte_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(token_file_export(spark, sample).collect()) == expected
