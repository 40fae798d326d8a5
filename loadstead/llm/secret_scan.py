"""Detect credentials, including multi-part credentials. Everything runs in the JVM.

A strong detector's matches are always reported. A weak detector matches values that are harmless alone, such as a user
name, a host or a random-looking string. A weak match is reported only if a complementary match is nearby in the same
paragraph: an identifier or endpoint requires a secret, and a secret requires an identifier or endpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstead.llm.frames import stored, deduplicate_by_id

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A Java regex that must not match the empty string. A match's `value_group` must be at least `min_length` long."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    value_group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "A-Za-z0-9+/_-"

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        value_group=2,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(user(?:_?name|_?id)?|uid|login|(?:client|account|key|app)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        value_group=2,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(pass(?:word|wd|phrase|code)?|pwd?|pin){_ASSIGNMENT_PATTERN}([^\s"';,]+)""",
        value_group=2,
        min_length=3,
    ),
    # Base64 long enough to be a key, containing a digit and both lowercase and uppercase letters.
    Detector(
        "opaque",
        SECRET,
        rf"(?<![{_BASE64}])(?=[{_BASE64}]{{32}})(?=[{_BASE64}]*?[0-9])(?=[{_BASE64}]*?[a-z])(?=[{_BASE64}]*?[A-Z])"
        rf"[{_BASE64}]+={{0,2}}",
    ),
    Detector(
        "url",
        ENDPOINT,
        r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]{1,20}://[^\s"'<>/?#]+""",
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.:-]+)",
        value_group=2,
    ),
    Detector(
        "socket", ENDPOINT, r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}"
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_PARAGRAPH_BREAK = Detector("break", "break", r"\n[\x20\t\r]*\n")


def _extract_matches(detector: Detector, rank: int) -> Column:
    """Extract the detector's leftmost, non-overlapping matches in order, each with the gap since the previous match."""

    def get_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(detector.pattern), group),
            lambda match: F.length(match),
        )

    gaps = F.transform(F.split("text", detector.pattern), lambda gap: F.length(gap))
    matches = F.arrays_zip(
        gaps.alias("gap"),
        get_lengths(0).alias("length"),
        get_lengths(detector.value_group).alias("value"),
    )
    metadata = {
        "kind": detector.kind,
        "role": detector.role,
        "strong": detector.strong,
        "least": detector.min_length,
    }
    literals = [
        F.lit(value).alias(name) for name, value in {"rank": rank, **metadata}.items()
    ]
    return F.struct(*literals, matches.alias("matches"))


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every match with its offsets and paragraph index, skipping documents that cannot produce a finding."""
    prefilters = [
        detector for detector in detectors if detector.strong or detector.role == SECRET
    ]
    filtered = docs.filter(
        reduce(
            or_,
            (F.col("text").rlike(detector.pattern) for detector in prefilters),
            F.lit(False),
        )
    )
    scans = F.array(
        *(
            _extract_matches(detector, rank)
            for rank, detector in enumerate([*detectors, _PARAGRAPH_BREAK])
        )
    )
    matches = (
        filtered.select("doc_id", F.inline(scans))
        .select("*", F.posexplode("matches").alias("number", "match"))
        .drop("matches")
        .filter("match.length is not null")
        .repartition("doc_id")
    )
    match_window = Window.partitionBy("doc_id", "rank").orderBy("number")
    spans = matches.withColumn(
        "end", F.sum(F.col("match.gap") + F.col("match.length")).over(match_window)
    ).withColumns(
        {
            "start": F.col("end") - F.col("match.length"),
            "value_start": F.col("end") - F.col("match.value"),
        }
    )
    is_break = F.col("role") == _PARAGRAPH_BREAK.role
    scoped_spans = spans.withColumn(
        "scope",
        F.count_if(is_break).over(Window.partitionBy("doc_id").orderBy("start")),
    )
    return scoped_spans.filter(
        ~is_break & (F.col("match.value") >= F.col("least"))
    ).drop("number", "match", "least")


def _filter_corroborated(candidates: DataFrame, reach: int) -> DataFrame:
    """Keep weak candidates that have a complementary match within `reach` characters in the same paragraph.

    The range join is implemented as an equi-join on bins of `reach` characters. Each bin holds a bounded number of
    matches, so the cost stays linear in text length even for a document that is one long list of credentials.
    """

    def explode_bins(spans: DataFrame, margin: int) -> DataFrame:
        first_bin = F.floor((F.col("start") - margin) / reach)
        last_bin = F.floor((F.col("end") + margin) / reach)
        return spans.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))

    weak = explode_bins(candidates.filter("not strong"), reach)
    partners = explode_bins(candidates, 0)
    join_condition = F.expr(
        f"""weak.doc_id = partner.doc_id and weak.scope = partner.scope and weak.cell = partner.cell
        and (weak.role = '{SECRET}') != (partner.role = '{SECRET}')
        and greatest(weak.start, partner.start) - least(weak.end, partner.end) between 0 and {reach}"""
    )
    return (
        weak.alias("weak")
        .join(partners.alias("partner"), join_condition, "left_semi")
        .drop("cell")
        .distinct()
    )


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Return each document's `doc_id` and detected `spans`, sorted by start offset and then by detector order.

    A span has `start` and `end` (of the whole match, in code points, end exclusive), `value_start` (the offset of the
    value to redact), and its detector's `rank`, `kind`, `role` and `strong`. Spans of different kinds may overlap, but
    overlapping spans do not corroborate each other. Null or empty text has no spans. Ids are deduplicated with
    `deduplicate_by_id`, other columns are ignored, and empty input gives an empty result. No text is shuffled, and the
    result contains no secret values.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    corpus = deduplicate_by_id(docs.select("doc_id", "text"))
    candidates = stored(_find_candidates(corpus, detectors), "secret-candidates")
    findings = candidates.filter("strong").unionByName(
        _filter_corroborated(candidates, reach)
    )
    span = F.struct("start", "rank", "end", "value_start", "kind", "role", "strong")
    doc_spans = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    return (
        corpus.select("doc_id")
        .join(doc_spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )
