"""Run pretrained tokenizers inside Spark tasks."""

import hashlib
import os
import re
from collections.abc import Callable
from importlib.metadata import version
from itertools import chain, compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

# Maps UTF-8 encoded texts to a flat array of token ids and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

ID_TYPE = np.dtype("<u4")
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Piece cache capacity: about 100 MB per Python worker.
REMEMBERED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 48
_PIECES_PER_CALL = 256
# The character that represents a space in a byte-level vocabulary.
_SPACE_TOKEN = "Ġ"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
        map(len, id_lists), np.int64
    )


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _as_list(values: pa.Array) -> list[bytes]:
    # Several times faster than `to_pylist` for short values.
    return values.to_numpy(zero_copy_only=False).tolist()


def _split_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return _as_list(_to_binary_array(ids, offsets * ID_TYPE.itemsize))


def _byte_class(predicate: Callable[[bytes], bool]) -> np.ndarray:
    return np.array([predicate(bytes([byte])) for byte in range(256)])


_IS_ALPHANUMERIC = _byte_class(bytes.isalnum)
_IS_OTHER_ASCII = _byte_class(lambda byte: byte.isascii() and not byte.isalnum())
_IS_VISIBLE_ASCII = _byte_class(lambda byte: b" " < byte < b"\x7f")
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_STARTS_NO_SPACE = _byte_class(
    lambda byte: byte > b" " and byte not in b"\xc2\xe1\xe2\xe3"
)
_SPACED_WORD = re.compile(rb" [^\x00-\x20\xc2\xe1\xe2\xe3][^ ]*")


class _CachingPieceEncoder:
    """Wrap a byte-level tokenizer and cache the token ids of recurring text pieces, without changing its output.

    A byte-level tokenizer splits text with a fixed regex and encodes each piece independently. This encoder only
    splits at boundaries where that regex always splits, regardless of context.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._special_strings = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._starts_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts_with_space[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token[:1] == _SPACE_TOKEN
            ]
        ] = True
        self._remembered: dict[bytes, bytes] = {}

    @staticmethod
    def suits(tokenizer: tokenizers.Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        return (
            is_byte_level
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _bytes_and_offsets(texts)
        piece_offsets = self._cuts(texts, data, text_offsets)
        pieces = _to_binary_array(data, piece_offsets).dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(_as_list(pieces.dictionary)), pa.large_binary()
        )
        id_bytes, id_offsets = _bytes_and_offsets(packed_ids.take(pieces.indices))
        return (
            id_bytes.view(ID_TYPE),
            np.diff(id_offsets[np.searchsorted(piece_offsets, text_offsets)])
            // ID_TYPE.itemsize,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        starts_non_space = _STARTS_NO_SPACE[data]
        # Split after a word or number, before a word's leading space, and after an isolated newline.
        is_boundary[1:-1] = _IS_ALPHANUMERIC[data[:-1]] & _IS_OTHER_ASCII[data[1:]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_non_space[1:]
        is_boundary[2:-1] |= (
            _IS_VISIBLE_ASCII[data[:-2]]
            & (data[1:-1] == ord("\n"))
            & starts_non_space[2:]
        )
        for special_token in self._special_strings:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, special_token)
            ).to_pylist():
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._remembered) > REMEMBERED_PIECES:
            self._remembered = {
                piece: self._remembered[piece]
                for piece in pieces
                if piece in self._remembered
            }
        packed_ids = list(map(self._remembered.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        is_word = list(
            map(_SPACED_WORD.fullmatch, map(pieces.__getitem__, cache_misses))
        )
        for encode, mask in (
            (self._encode_words, is_word),
            (self._encode_apart, map(not_, is_word)),
        ):
            indices = list(compress(cache_misses, mask))
            for start in range(0, len(indices), _PIECES_PER_CALL):
                batch_indices = indices[start : start + _PIECES_PER_CALL]
                for index, ids in zip(
                    batch_indices, encode([pieces[index] for index in batch_indices])
                ):
                    packed_ids[index] = ids
                    if len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES:
                        self._remembered[pieces[index]] = ids
        return packed_ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one string for speed, then split the ids at each word's single leading space."""
        ids = self._tokenizer.encode(
            b"".join(words).decode(errors="replace"), add_special_tokens=False
        ).ids
        ids = np.array(ids, ID_TYPE)
        starts = np.flatnonzero(self._starts_with_space[ids])
        return (
            _split_ids(ids, np.append(starts, len(ids)))
            if len(starts) == len(words)
            else self._encode_apart(words)
        )

    def _encode_apart(self, pieces: list[bytes]) -> list[bytes]:
        encoded = self._tokenizer.encode(
            _decode_texts(pieces), is_pretokenized=True, add_special_tokens=False
        )
        return _split_ids(
            np.array(encoded.ids, ID_TYPE),
            np.searchsorted(encoded.word_ids, np.arange(len(pieces) + 1)),
        )


def _load_encoder(library: str, content: bytes) -> Encoder:
    if library == "sentencepiece":
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: _flatten_ids(
            [model.encode(text) for text in _decode_texts(texts.to_pylist())]
        )
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _CachingPieceEncoder.suits(tokenizer):
        return _CachingPieceEncoder(tokenizer)
    return lambda texts: _flatten_ids(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_texts(texts.to_pylist())
        ]
    )


class SharedTokenizer:
    """A `tokenizers` .json or `sentencepiece` .model file, broadcast so that executors need no local copy.

    Texts are encoded in full, without BOS/EOS tokens, truncation or padding. Special tokens within a text get the
    library's default handling, and invalid UTF-8 bytes are decoded as replacement characters.
    """

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARIES)}, unlike {path}"
            )
        content = Path(path).read_bytes()
        self._library = _LIBRARIES[Path(path).suffix]
        self.digest = hashlib.sha256(
            f"{self._library} {version(self._library)}\n".encode() + content
        ).hexdigest()
        self._shared = spark.sparkContext.broadcast({"content": content})

    def encoder(self) -> Encoder:
        """Return this Python worker's encoder, cached in the broadcast value for reuse by later tasks."""
        broadcast_value = self._shared.value
        if "encoder" not in broadcast_value:
            broadcast_value["encoder"] = _load_encoder(
                self._library, broadcast_value["content"]
            )
        return broadcast_value["encoder"]
