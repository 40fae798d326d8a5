"""Score text toxicity with a weighted lexicon.

Texts and terms are normalised the same way, so leetspeak such as `1d10t` and Cyrillic homoglyphs match the plain word.
A single Aho-Corasick automaton matches all terms and exception phrases on word boundaries. The weights of terms outside
exception phrases are summed and normalised by text length, and a logistic function maps that density to a score. Terms,
weights and logistic coefficients can be learned from labelled texts in any language.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadstead.llm.chunks import (
    ngram_hashes,
    map_chunks,
    split_texts_by_size,
    utf8_bytes,
)
from loadstead.llm.folding import NormalizedTexts, TextNormalizer, plain_character
from loadstead.llm.frames import stored
from loadstead.operators.versions import get_earliest_rows

# Maps each Latin letter to the digits, symbols and Cyrillic or Greek letters substituted for it.
# `1` can replace either `i` or `l`, so both letters normalise to `i`.
HOMOGLYPHS = {
    "a": "4аАαΑ",
    "b": "8ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һНΗ",
    "i": "1lLіІιΙӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# These symbols are treated as letters only inside a word; elsewhere they are punctuation.
_INNER_SIGNS = {"@": "a", "!": "i", "|": "i"}
_INNER_SIGN = re.compile(r"[@!|](?<=\w.)(?=\w)")

# Length smoothing: added to each word count so that one ambiguous word does not flag a very short text.
PADDING_WORDS = 50
# Learned weights use a lower confidence bound this many standard errors below the observed toxic rate.
_CONFIDENCE_Z = 2.0
# Prior strength: a seed lexicon weight counts as this many labelled texts.
_PRIOR_WEIGHT_TEXTS = 5
# Near-duplicate examples are detected with one MinHash per shingle length.
_SHINGLE_WORDS = (3, 4, 5)


def _latin_character(character: str) -> str:
    normalized = _HOMOGLYPH_TO_LETTER.get(character) or plain_character(character)
    return _HOMOGLYPH_TO_LETTER.get(normalized, normalized)


class _Deobfuscator:
    """Normalise Unicode compatibility forms, case, homoglyphs and leetspeak."""

    def __init__(self):
        self._fold = TextNormalizer(_latin_character)

    def __call__(self, texts: Sequence[str] | pa.Array) -> NormalizedTexts:
        if isinstance(texts, pa.Array):
            texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        nfkc_texts = (unicodedata.normalize("NFKC", text) for text in texts)
        return self._fold(
            [
                _INNER_SIGN.sub(lambda match: _INNER_SIGNS[match[0]], text)
                for text in nfkc_texts
            ]
        )


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted from 0 to 1, exception phrases that suppress matches, and the score's logistic coefficients."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    intercept: float = -4.0
    slope: float = 8.0

    def density(self, text: Column) -> Column:
        """Sum the matched term weights and divide by the square root of the text length in hundreds of words.

        Overlapping matches all count. Noise from chance matches grows with the square root of the length, and
        dividing by the length itself would let padding hide toxic content.
        """

        @F.arrow_udf("double")
        def term_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = _LexiconMatcher(self)
            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [
                            [],
                            *(
                                matcher.densities(texts[chunk])
                                for chunk in split_texts_by_size(texts)
                            ),
                        ]
                    )
                )

        return term_density(utf8_bytes(text))

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null or empty text scores the same as text with no matches."""
        return 1 / (
            1 + F.exp(-self.intercept - self.slope * F.log1p(self.density(text)))
        )


# Seed lexicon of common English insults and threats, usable without labels. Ambiguous terms have lower weights.
STARTER_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "asshole",
                "cretin",
                "dumbass",
                "idiot",
                "imbecile",
                "jackass",
                "moron",
                "scumbag",
            ],
            1.0,
        ),
        **dict.fromkeys(
            ["drop dead", "go to hell", "kill yourself", "piece of shit"], 1.0
        ),
        **dict.fromkeys(
            ["bastard", "bitch", "dumb", "jerk", "loser", "scum", "shut up", "stupid"],
            0.6,
        ),
    },
    exceptions=(
        "bastard file",
        "dumb luck",
        "idiot proof",
        "jerk chicken",
        "keep it simple stupid",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
        "winner and loser",
    ),
)


class _LexiconMatcher:
    """Aho-Corasick matcher for a lexicon, built once per task."""

    def __init__(self, lexicon: Lexicon):
        self._unmask = _Deobfuscator()
        self.terms = list(lexicon.weights)
        self.weights = np.array(list(lexicon.weights.values()), float)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        phrases = self._unmask([*self.terms, *lexicon.exceptions]).texts()
        self._lengths = np.array([len(phrase) for phrase in phrases], np.int64)
        for phrase_id, phrase in enumerate(phrases):
            self._automaton.add_word(f" {phrase} ", phrase_id)
        self._automaton.make_automaton()

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row and term indices of matches not enclosed by an exception, and each text's word count."""
        normalized = self._unmask(texts)
        matches = self._automaton.iter(str(normalized)) if self.terms else ()
        ends, phrase_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        starts = ends - self._lengths[phrase_ids]
        is_term = phrase_ids < len(self.terms)
        order = np.lexsort((is_term, starts))
        max_exception_ends = np.maximum.accumulate(np.where(is_term, -1, ends)[order])
        valid_indices = order[ends[order] > max_exception_ends]
        return (
            normalized.rows_at(starts[valid_indices]),
            phrase_ids[valid_indices],
            normalized.word_counts(),
        )

    def densities(self, texts: pa.Array) -> np.ndarray:
        rows, term_ids, word_counts = self.find(texts)
        return np.bincount(rows, self.weights[term_ids], len(texts)) / np.sqrt(
            (word_counts + PADDING_WORDS) / 100
        )


def _min_hashes(texts: pa.Array) -> pa.Array:
    def compute_signature(text: bytes) -> list[int]:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.split() or [b""]), np.uint64
        )
        return [
            ngram_hashes(word_hashes, min(length, len(word_hashes)))
            .view(np.int64)
            .min()
            for length in _SHINGLE_WORDS
        ]

    return pa.array(
        map(compute_signature, texts.to_pylist()), pa.list_(pa.int64()), size=len(texts)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Sample labelled documents for `fit_lexicon`, returning `text` and `toxic` (0 or 1).

    At most `max_examples` labels are sampled by id hash, which keeps them small enough to broadcast and avoids
    shuffling text. Null labels are ignored, and an id with conflicting labels counts as toxic. Examples that share a
    label and a MinHash are deduplicated to the lowest id, because a heavily duplicated toxic text would inflate the
    weight of every word in it.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    ordered_labels = (
        binary_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(ordered_labels.limit(max_examples)), "doc_id"
    )
    hashes = F.arrow_udf(_min_hashes, "array<bigint>")(utf8_bytes(F.col("text")))
    examples = stored(labelled_docs.withColumn("hashes", hashes), "toxicity-examples")

    deduplicated = examples.drop("text")
    for index in range(len(_SHINGLE_WORDS)):
        deduplicated = get_earliest_rows(
            deduplicated.withColumn("hash", F.col("hashes")[index]),
            ["toxic", "hash"],
            ["doc_id"],
        )
    deduplicated_ids = F.broadcast(
        stored(deduplicated.select("doc_id").distinct(), "toxicity-originals")
    )
    return examples.join(deduplicated_ids, "doc_id", "left_semi").select(
        "text", "toxic"
    )


def _count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    deobfuscate = _Deobfuscator()
    for chunk in chunks:
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, is_toxic in zip(
            deobfuscate(chunk["text"]).texts(), chunk["toxic"].to_pylist()
        ):
            distinct_words = set(text.split())
            doc_freq.update(distinct_words)
            if is_toxic:
                toxic_doc_freq.update(distinct_words)
        if doc_freq:
            toxic_counts = [toxic_doc_freq.get(term, 0) for term in doc_freq]
            yield pa.record_batch(
                {
                    "term": list(doc_freq),
                    "n": list(doc_freq.values()),
                    "toxic": toxic_counts,
                }
            )


def _learn_weights(
    examples: DataFrame, base_rate: float, seed_lexicon: Lexicon, max_terms: int
) -> dict[str, float]:
    """Weight each word by how far the lower confidence bound of its toxic rate exceeds the base rate."""
    partial_counts = map_chunks(
        examples, _count_words, "term string, n bigint, toxic bigint", ["toxic"]
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    priors = dict(
        zip(
            _Deobfuscator()(list(seed_lexicon.weights)).texts(),
            seed_lexicon.weights.values(),
        )
    )
    has_prior = F.col("term").isin(list(priors))

    # Lower bound of the Wilson score interval.
    n = F.col("n")
    toxic = F.col("toxic")
    z_squared = _CONFIDENCE_Z**2
    lower_bound = (
        toxic
        + z_squared / 2
        - _CONFIDENCE_Z * F.sqrt(toxic * (n - toxic) / n + z_squared / 4)
    ) / (n + z_squared)
    weighted_terms = term_counts.withColumn(
        "weight", (lower_bound - base_rate) / (1 - base_rate)
    )
    candidate_terms = weighted_terms.filter(has_prior | (F.col("weight") >= 1 / 3))
    top_terms = candidate_terms.orderBy(
        F.desc(has_prior), F.desc("weight"), "term"
    ).take(max_terms + len(priors))

    weights = priors | {row.term: row.weight for row in top_terms}
    for row in top_terms:
        if row.term in priors:
            observed = (row.toxic - base_rate * row.n) / (1 - base_rate)
            weights[row.term] = (observed + _PRIOR_WEIGHT_TEXTS * priors[row.term]) / (
                row.n + _PRIOR_WEIGHT_TEXTS
            )
    return {term: weight for term, weight in sorted(weights.items()) if weight > 0}


def _fit_curve(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit a logistic regression to a histogram of term densities.

    Weak L2 regularisation towards the lexicon's current coefficients keeps the solution finite.
    """
    density_bin = F.round(F.log1p(lexicon.density(F.col("text"))), 2).alias("level")
    histogram = (
        examples.select(density_bin, "toxic")
        .groupBy("level")
        .agg(F.count("*"), F.sum("toxic"))
    )
    bins, doc_counts, toxic_counts = np.array(sorted(histogram.collect()), float).T
    features = np.stack([np.ones_like(bins), bins])
    l2_penalty = 0.5
    coefficients = prior = np.array([lexicon.intercept, lexicon.slope])
    for _ in range(500):
        # Minimise the Jaakkola-Jordan quadratic bound on the loss: slower than Newton's method, but cannot overshoot.
        margin = np.maximum(np.abs(coefficients @ features), 1e-6)
        hessian = (
            features * doc_counts * np.tanh(margin / 2) / (2 * margin)
        ) @ features.T + l2_penalty * np.eye(2)
        coefficients = np.linalg.solve(
            hessian, features @ (toxic_counts - doc_counts / 2) + l2_penalty * prior
        )
    return replace(
        lexicon,
        intercept=float(coefficients[0]),
        slope=max(float(coefficients[1]), 0.0),
    )


def fit_lexicon(
    examples: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend a seed lexicon with up to `max_terms` words that predict toxicity, and fit its weights and coefficients.

    The seed lexicon is returned unchanged unless there are both toxic and non-toxic examples.
    """
    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return seed_lexicon
    return _fit_curve(
        examples,
        replace(
            seed_lexicon,
            weights=_learn_weights(examples, base_rate, seed_lexicon, max_terms),
        ),
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id` and `score` for every row, scoring each full `text` independently and without a shuffle.

    Duplicate rows and rows with a null id are scored too. Other columns are ignored; empty input gives empty output.
    """
    return docs.select("doc_id", lexicon.score(F.col("text")).alias("score"))


def remove_toxic_docs(docs: DataFrame, lexicon: Lexicon, threshold: float) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, preserving all columns."""
    return docs.filter(lexicon.score(F.col("text")) < threshold)
