"""Normalize texts so that differences in case, punctuation and spacing do not affect comparisons."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_SPACE = ord(" ")
_BORDER = ord("\n")
_DROPPED = 1
_UNSEEN = 0


def plain_character(character: str) -> str:
    """Lowercase letters, marks and digits, drop invisible format characters, and map everything else to a space."""
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    return character.upper().lower()[0] if category[0] in "LMN" else " "


@dataclass(frozen=True)
class NormalizedTexts:
    """Normalized texts in one code point array. Each is padded with a space on both sides; newlines only delimit."""

    codes: np.ndarray
    # Relative to the array before normalization: each code point's position, and each text's start and length.
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __str__(self) -> str:
        return self.codes.tobytes().decode("utf-32-le")

    def texts(self) -> list[str]:
        """Return the normalized texts without leading or trailing spaces."""
        return [line.strip(" ") for line in str(self).split("\n") if line]

    def word_counts(self) -> np.ndarray:
        """Return the word count of each normalized text."""
        return (
            np.add.reduceat(
                self.codes == _SPACE, np.searchsorted(self.origins, self.starts - 1)
            )
            - 1
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return (
            np.searchsorted(self.starts - 1, self.origins[positions], side="right") - 1
        )

    def offsets_at(self, positions: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Map each position to a code point offset in its original text, clamped to the bounds of that text."""
        return np.clip(
            self.origins.take(positions, mode="clip") - self.starts[row_indices],
            0,
            self.lengths[row_indices],
        )


class TextNormalizer:
    """Maps each character to at most one character using a rule, and collapses consecutive spaces.

    The rule is called once per distinct character, and its result is cached in a lookup table.
    """

    def __init__(self, rule: Callable[[str], str] = plain_character):
        self._rule = rule
        self._table = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)

    def __call__(
        self, texts: Sequence[str], separator_length: int = 1
    ) -> NormalizedTexts:
        """Normalize the texts, appending `separator_length` newlines to each."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        padded_lengths = lengths + 2 + separator_length
        starts = np.cumsum(padded_lengths) - padded_lengths + 1
        suffix = " " * (1 + separator_length)
        codes = self._look_up(
            np.frombuffer(
                "".join(f" {text}{suffix}" for text in texts).encode("utf-32-le"), "<u4"
            )
        )
        codes[(starts + lengths + 1)[:, None] + np.arange(separator_length)] = _BORDER
        visible_positions = np.flatnonzero(codes != _DROPPED)
        is_space = codes[visible_positions] == _SPACE
        origins = visible_positions[~(is_space & np.roll(is_space, 1))]
        return NormalizedTexts(codes[origins], origins, starts, lengths)

    def _look_up(self, code_points: np.ndarray) -> np.ndarray:
        codes = self._table[code_points]
        cache_misses = np.unique(code_points[codes == _UNSEEN]).tolist()
        for code_point in cache_misses:
            normalized = self._rule(chr(code_point))
            self._table[code_point] = ord(normalized) if normalized else _DROPPED
        return self._table[code_points] if cache_misses else codes
