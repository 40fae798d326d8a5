"""Detect benchmark contamination in a corpus, including reformatted or lightly edited passages.

Texts are normalized before comparison: lowercased, with each run of non-alphanumeric characters collapsed to a space.
A *passage* is a sliding window over a benchmark item, with a stride of one character. By the q-gram lemma, a passage of
m characters that matches with at most k edits shares m + 1 - (k + 1) * q of its q-grams with the text, all on k + 1
adjacent diagonals. Shared q-grams are therefore counted per passage in overlapping diagonal bands. Each passage that
meets the threshold in a band is verified by banded alignment, unless a lower bound from a neighbouring passage's
alignment prunes it. Neither filter produces false negatives.
See Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches" (2006).

The corpus is never shuffled. Tasks read the benchmark from shared storage in bounded blocks, one corpus scan per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstead.llm.chunks import (
    split_by_size,
    concatenated_ranges,
    ngram_hashes,
    map_chunks,
)
from loadstead.llm.folding import NormalizedTexts, TextNormalizer
from loadstead.llm.frames import stored, with_running_sums
from loadstead.operators.frames import union_by_name
from loadstead.operators.joins import lookup_join
from loadstead.session import make_temp_path
from loadstead.sources.files import Folder
from loadstead.sources.objects import arrow_folder
from loadstead.sources.staging import SEGMENT, to_ddl, create_empty_df, stage_segments

_LEAK_COLUMNS = [
    (name, "bigint") for name in ("doc_id", "item_id", "start", "end", "edits")
]

_TEXT_BYTES_PER_BATCH = 2**19
_HITS_AT_ONCE = 2**20
_BANDS_PER_BATCH = 2**12
_NEIGHBOURS = 48
_MAX_SLOT_BITS = 24


@dataclass(frozen=True)
class Tolerance:
    """Fuzzy matching thresholds. A leak is a passage that matches with edits in at most `error_rate` of its characters.

    A passage is any `passage_chars` consecutive characters of an item, or the whole item if it is shorter. Items under
    `min_chars` are too short to indicate contamination and are ignored.
    The edit budget of a short item is capped so that at least one q-gram of `gram_chars` characters stays intact.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    gram_chars: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if not (
            1 <= self.gram_chars <= self.min_chars <= self.passage_chars
            and self.error_rate >= 0
        ):
            raise ValueError(
                "need 1 <= gram_chars <= min_chars <= passage_chars and error_rate >= 0"
            )

    def edit_budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return min(int(length * self.error_rate), length // self.gram_chars - 1)


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _BANDS_PER_BATCH]
        for start in range(0, len(indices), _BANDS_PER_BATCH)
    ]


def _distinct_passage_starts(text: str, length: int) -> Iterator[int]:
    """Yield the start offset of each passage of the given length, skipping duplicates of earlier passages."""
    first_start_by_hash = {}
    for start in range(len(text) - length + 1):
        passage = text[start : start + length]
        first_start = first_start_by_hash.setdefault(hash(passage), start)
        if first_start == start or not text.startswith(passage, first_start):
            yield start


class PassageIndex:
    """An inverted index from q-gram hashes to their positions in a block of concatenated benchmark items.

    Passages are identified by their start offset in the concatenated text.
    """

    def __init__(self, items: list[tuple[int | None, str]], tolerance: Tolerance):
        self._fold = TextNormalizer()
        self._gram = tolerance.gram_chars
        self._longest = tolerance.passage_chars
        normalized = zip(
            [item_id for item_id, _ in items],
            self._fold([text for _, text in items]).texts(),
        )
        items = [
            (item_id, text)
            for item_id, text in normalized
            if len(text) >= tolerance.min_chars
        ]
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        item_lengths = np.array([len(text) for _, text in items], np.int64)
        self._item_starts = np.cumsum(item_lengths) - item_lengths
        self._item_at = np.repeat(np.arange(len(items), dtype=np.int32), item_lengths)
        self._lengths = np.minimum(item_lengths, self._longest)
        self._last_passages = self._item_starts + item_lengths - self._lengths
        self._budgets = np.array(
            [tolerance.edit_budget(length) for length in self._lengths.tolist()],
            np.int64,
        )
        self._least_shared = self._lengths + 1 - (self._budgets + 1) * self._gram
        # Bands are two strips wide and overlap by one strip, so the diagonals of any match fit within a single band.
        self._strip = int(self._budgets.max(initial=0)) + 1

        self._codes = np.frombuffer(
            "".join(text for _, text in items).encode("utf-32-le"), "<u4"
        )
        self._is_distinct = np.zeros(len(self._codes), bool)
        for (_, text), start, length in zip(
            items, self._item_starts, self._lengths.tolist()
        ):
            self._is_distinct[
                start + np.fromiter(_distinct_passage_starts(text, length), np.int64)
            ] = True
        positions = concatenated_ranges(
            self._item_starts, item_lengths - self._gram + 1
        )
        gram_hashes = ngram_hashes(self._codes, self._gram)[positions]
        order = np.argsort(gram_hashes)
        self._grams = gram_hashes[order]
        self._places = positions[order].astype(np.int32)
        slot_bits = min(len(gram_hashes).bit_length() + 5, _MAX_SLOT_BITS)
        self._slot_shift = 32 - slot_bits
        slots, slot_sizes = np.unique(
            self._grams >> self._slot_shift, return_counts=True
        )
        self._slot_starts = np.zeros(2**slot_bits + 1, np.int32)
        self._slot_starts[slots + 1] = slot_sizes
        self._is_occupied = self._slot_starts[1:] > 0
        np.cumsum(self._slot_starts, out=self._slot_starts)

    def matches(self, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the verified passage matches in a chunk, aggregated by document and item within each batch."""
        # The separator between texts is longer than any edit budget, so a match cannot span two documents.
        texts = self._fold(
            [text.decode(errors="replace") for text in chunk["text"].to_pylist()],
            self._strip,
        )
        for passages, diagonals in self.promising_bands(texts):
            edits, starts, ends = self._align(texts.codes, passages, diagonals)
            items = self._item_at[passages]
            is_match = edits <= self._budgets[items]
            row_indices = texts.rows_at((starts[is_match] + ends[is_match]) // 2)
            group_keys = row_indices * len(self._item_ids) + items[is_match]
            order = np.argsort(group_keys)
            group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices[order[group_starts]]),
                    "item_id": self._item_ids.take(
                        items[is_match][order[group_starts]]
                    ),
                    "start": np.minimum.reduceat(
                        texts.offsets_at(starts[is_match], row_indices)[order],
                        group_starts,
                    ),
                    "end": np.maximum.reduceat(
                        texts.offsets_at(ends[is_match], row_indices)[order],
                        group_starts,
                    ),
                    "edits": np.minimum.reduceat(
                        edits[is_match][order], group_starts
                    ).astype(np.int64),
                }
            )

    def promising_bands(
        self, texts: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate passages, each paired with the lowest diagonal of a band where it may match."""
        gram_hashes = ngram_hashes(texts.codes, self._gram)
        slots = gram_hashes >> self._slot_shift
        probe_positions = np.flatnonzero(self._is_occupied[slots])
        starts = self._slot_starts[slots[probe_positions]]
        counts = self._slot_starts[slots[probe_positions] + 1] - starts
        for run in split_by_size(counts, _HITS_AT_ONCE):
            # Overlap runs by the maximum match length so that each match falls entirely within one run.
            run = slice(run.start, run.stop + self._longest + self._strip)
            entries = concatenated_ranges(starts[run], counts[run])
            text_pos = np.repeat(probe_positions[run], counts[run])
            is_hit = self._grams[entries] == gram_hashes[text_pos]
            item_pos = self._places[entries[is_hit]]
            bands, passages = self._slide(
                (text_pos[is_hit] - item_pos) // self._strip, item_pos
            )
            diagonals = bands * self._strip + passages
            for batch in _split_into_batches(
                self._within_reach(texts.codes, passages, diagonals)
            ):
                yield passages[batch], diagonals[batch]

    def _slide(
        self, strips: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (band, passage) pairs that meet the q-gram threshold. A band is identified by its lower strip."""
        n_codes = len(self._codes)
        hits = strips * n_codes + positions
        hits = np.sort(np.concatenate([hits, hits - n_codes]))
        positions = hits % n_codes
        items = self._item_at[positions]
        band_starts = hits - positions
        # Assign each passage to its first hit: it must start after the previous hit and cover the last required one.
        last_required = np.arange(len(hits)) + self._least_shared[items] - 1
        min_starts = (
            hits.take(last_required, mode="clip") + self._gram - self._lengths[items]
        )
        min_starts[1:] = np.maximum(min_starts[1:], hits[:-1] + 1)
        min_starts = np.maximum(min_starts, band_starts + self._item_starts[items])
        counts = (
            np.minimum(hits, band_starts + self._last_passages[items]) + 1 - min_starts
        )
        meets_threshold = (last_required < len(hits)) & (counts > 0)
        bands, passages = np.divmod(
            concatenated_ranges(min_starts[meets_threshold], counts[meets_threshold]),
            n_codes,
        )
        is_distinct = self._is_distinct[passages]
        return bands[is_distinct], passages[is_distinct]

    def _within_reach(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the candidates whose edit distance lower bound is within their edit budget.

        Shifting a passage by one character within its band changes its edit distance by at most one. The middle passage
        of each group of neighbours serves as a pivot: its edit distance minus the shift bounds the others from below.
        """
        items = self._item_at[passages]
        group_keys = np.stack([diagonals - passages, items, passages // _NEIGHBOURS])
        group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
        group_sizes = np.diff(group_starts, append=len(passages))
        pivots = group_starts + group_sizes // 2
        edits = np.zeros(len(passages), np.int64)
        for batch in _split_into_batches(pivots):
            edits[batch] = self._align(codes, passages[batch], diagonals[batch])[0]
        pivots = np.repeat(pivots, group_sizes)
        return np.flatnonzero(
            edits[pivots] - np.abs(passages - passages[pivots]) <= self._budgets[items]
        )

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each passage's banded edit distance to the text, with the start and end of its best alignment.

        Each dynamic programming cell packs `edits * width + start diagonal`, so taking minima propagates the start.
        """
        width = 2 * self._strip
        positions = diagonals + np.arange(self._longest + width)[:, None]
        text = np.where(
            (positions >= 0) & (positions < len(codes)),
            codes.take(positions, mode="clip"),
            0,
        )
        pattern = self._codes.take(
            passages + np.arange(self._longest)[:, None], mode="clip"
        )
        lengths = self._lengths[self._item_at[passages]]
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        costs = np.repeat(band_offsets, len(passages), axis=1)
        # Power-of-two gap lengths combine to cover a run of insertions of any length.
        gaps = [2**power for power in range((width - 1).bit_length())]
        min_length = lengths.min()
        for row in range(lengths.max()):
            next_costs = costs + (text[row : row + width] != pattern[row]) * np.int32(
                width
            )
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            for gap in gaps:
                np.minimum(
                    next_costs[gap:],
                    next_costs[:-gap] + gap * width,
                    out=next_costs[gap:],
                )
            costs = (
                next_costs
                if row < min_length
                else np.where(row < lengths, next_costs, costs)
            )
        edits, start_offsets = np.divmod(costs.min(axis=0), width)
        return (
            edits,
            diagonals + start_offsets,
            diagonals + costs.argmin(axis=0) + lengths,
        )


def _write_item_blocks(benchmark: DataFrame, block_chars: int) -> list[str]:
    """Write the deduplicated items in blocks of `block_chars` characters plus at most one item; return their URIs."""
    spark = benchmark.sparkSession
    item_size = F.length("text") + 1
    columns = F.col("item_id").cast("bigint").alias("item_id"), F.make_valid_utf8(
        "text"
    ).alias("text")
    items = benchmark.filter("text is not null").select(*columns).distinct()
    block_id = F.floor((F.col("chars") - item_size) / block_chars).alias(SEGMENT)
    segmented_df = with_running_sums(
        items, ["item_id", "text"], chars=item_size
    ).select("item_id", "text", block_id)
    blocks = stage_segments(
        segmented_df.repartition(SEGMENT), make_temp_path(spark, "benchmark")
    )
    return [Folder(spark, block.folder).uri for block in blocks.values()]


def _match_chunks(
    block: str, tolerance: Tolerance, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = arrow_folder(block)
    items = pq.read_table(
        path, filesystem=filesystem, partitioning=None, use_threads=False
    ).to_pylist()
    index = PassageIndex([(item["item_id"], item["text"]) for item in items], tolerance)
    for chunk in chunks:
        yield from index.matches(chunk)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_chars: int = 2**20,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair where the document contains a passage of the benchmark item.

    `start` and `end` (code points, end exclusive) span all matched passages of the item, and `edits` is their minimum
    edit distance. Null and empty texts on either side never match. Rows with the same id, including null, are
    aggregated together. Other columns are ignored, and an empty corpus or benchmark produces no rows.
    """
    spark = docs.sparkSession
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    ]
    leaks = [create_empty_df(spark, _LEAK_COLUMNS)]
    for block in _write_item_blocks(benchmark, block_chars):
        leaks.append(
            stored(
                map_chunks(
                    docs,
                    partial(_match_chunks, block, tolerance),
                    to_ddl(_LEAK_COLUMNS),
                ),
                "leaks",
            )
        )
    return union_by_name(leaks).groupBy("doc_id", "item_id").agg(*aggregations)


def remove_leaked_docs(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Drop the rows whose `doc_id` is flagged by `find_leaks`, preserving all columns."""
    leaked_ids = find_leaks(docs, benchmark, tolerance).select("doc_id").distinct()
    nested_df = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(
        nested_df, stored(leaked_ids, "leaking"), ["doc_id"], "left_anti"
    ).select("row.*")
