"""Classify URLs with manual site rules, falling back to association rules mined from labelled URLs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.llm.frames import salted_left_join, stored
from loadstead.llm.rule_growth import Tally, Thresholds, grow_rules
from loadstead.operators.balance import shuffle_partitions
from loadstead.sources.staging import to_ddl, create_empty_df

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_RULES_PER_BATCH = 10_000
_MINED_COLUMNS = [
    ("tokens", "array<string>"),
    ("verdict", "string"),
    ("confidence", "double"),
    ("support", "double"),
    ("rarest", "string"),
]


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z. Empty if there is no `://`."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's sorted, distinct alphabetic tokens, prefixed by URL part, such as `host:bets` or `path:en`."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def _match_best_rules(token_sets: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the `best` matching rule for each distinct set of `tokens`, omitting sets with no match.

    Rules rank by highest confidence, then fewest tokens, then highest support. The inverted index keys each rule by
    its rarest token only, so each set is checked against few rules, and at most once against each.
    """
    sortable_rule = F.struct(
        F.col("confidence"),
        (-F.size("tokens")).alias("brevity"),
        F.col("support"),
        F.col("tokens"),
        F.col("verdict"),
    )
    postings = mined_rules.groupBy(F.col("rarest").alias("token")).agg(
        F.collect_list(sortable_rule).alias("rules")
    )
    candidates = salted_left_join(
        token_sets.withColumn("token", F.explode("tokens")),
        postings,
        ["token"],
        ["tokens"],
    )
    matching_rules = F.filter(
        "rules", lambda rule: F.size(F.array_except(rule["tokens"], "tokens")) == 0
    )
    matches = candidates.select(
        "tokens", F.array_max(matching_rules).alias("best")
    ).filter("best is not null")
    return matches.groupBy("tokens").agg(F.max("best").alias("best"))


def _build_pattern_bases(
    token_set_counts: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Build each frequent `token`'s conditional pattern base: every prefix `path` with its label counts."""
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "token")), asc=False
    )
    label_sums = [F.sum(name).alias(name) for name in ("allowed", "blocked")]
    transactions = (
        salted_left_join(
            token_set_counts.withColumn("token", F.explode("tokens")),
            frequent_tokens,
            ["token"],
            ["tokens"],
        )
        .filter("frequency is not null")
        .groupBy("tokens", "allowed", "blocked")
        .agg(tokens_by_frequency["token"].alias("items"))
        .groupBy("items")
        .agg(*label_sums)
    )
    max_confidences = F.expr(
        "array(max(allowed / (allowed + blocked)), max(blocked / (allowed + blocked)))"
    )
    return (
        transactions.select("*", F.posexplode("items").alias("place", "token"))
        .groupBy("token", F.slice("items", 1, F.col("place")).alias("path"))
        .agg(*label_sums, max_confidences.alias("ceilings"))
    )


def _grow_rule_batches(
    thresholds: Thresholds, total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of rules mined from conditional pattern bases. The input must be sorted by token."""
    for token, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("token")
    ):
        pattern_base = [
            (
                row["path"],
                Tally((row["allowed"], row["blocked"]), tuple(row["ceilings"])),
            )
            for row in rows
        ]
        rules = grow_rules(token, pattern_base, thresholds)
        while rule_batch := list(islice(rules, _RULES_PER_BATCH)):
            yield pa.record_batch(
                {
                    "tokens": [rule.tokens for rule in rule_batch],
                    "verdict": [BLOCK if rule.label else ALLOW for rule in rule_batch],
                    "confidence": [rule.confidence for rule in rule_batch],
                    "support": [rule.hits / total for rule in rule_batch],
                    "rarest": [token] * len(rule_batch),
                }
            )


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_examples: int = 10,
    min_confidence: float = 0.7,
    min_lift: float = 1.05,
) -> DataFrame:
    """Mine association rules (token set => verdict) from `url` and the boolean `unwanted` label using FP-growth.

    A rule must meet `min_support` (a fraction), `min_examples` (a count), `min_confidence`, and `min_lift` over the
    verdict's base rate. It is pruned if a rule on a subset of its tokens has equal or higher confidence. All tokens of
    each example are used. Unlabelled examples are ignored, duplicates count separately, and too few examples give an
    empty result. The output columns are `tokens`, `verdict`, `confidence`, `support` and `rarest`.
    """
    is_unwanted = F.col("unwanted").cast("boolean")
    example_count = F.col("allowed") + F.col("blocked")
    labelled = examples.filter("unwanted is not null").select(
        url_tokens(F.col("url")).alias("tokens"), "unwanted"
    )
    label_counts = (F.count("*") - F.count_if(is_unwanted)).alias(
        "allowed"
    ), F.count_if(is_unwanted).alias("blocked")
    token_set_counts = stored(
        labelled.groupBy("tokens").agg(*label_counts), "url-examples"
    )
    total, num_allowed, num_blocked = token_set_counts.agg(
        F.sum(example_count), F.sum("allowed"), F.sum("blocked")
    ).first()
    if not total or total < min_examples:
        return create_empty_df(examples.sparkSession, _MINED_COLUMNS)
    min_count = max(min_support * total, min_examples - 0.5)
    thresholds = Thresholds(
        min_count, min_confidence, min_lift, (num_allowed / total, num_blocked / total)
    )

    token_counts = (
        token_set_counts.withColumn("token", F.explode("tokens"))
        .groupBy("token")
        .agg(F.sum(example_count).alias("frequency"))
    )
    frequent_tokens = stored(
        token_counts.filter(F.col("frequency") >= min_count), "url-tokens"
    )
    pattern_bases = _build_pattern_bases(token_set_counts, frequent_tokens).repartition(
        shuffle_partitions(token_set_counts), "token"
    )
    candidate_rules = pattern_bases.sortWithinPartitions("token").mapInArrow(
        partial(_grow_rule_batches, thresholds, total), to_ddl(_MINED_COLUMNS)
    )
    rules = stored(candidate_rules, "url-rules")
    non_redundant = _match_best_rules(rules.select("tokens").distinct(), rules).filter(
        "best.tokens = tokens"
    )
    return stored(
        rules.join(
            non_redundant.select("best.tokens", "best.verdict"), ["tokens", "verdict"]
        ),
        "url-rules",
    )


def judge_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each row's `url`, returning `page_id`, `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence`.

    The longest matching site rule takes precedence and is reported in `rule`; ties go to the first listed. Otherwise
    the best matching mined rule applies, and URLs with no match are allowed. `mined_rule` is reported even when a site
    rule overrides it. A null URL, or one without `://`, has an empty host and path. Duplicate rows and rows with a
    null id are classified too. Other columns are ignored; empty input gives empty output.
    """
    url = F.col("url")
    parsed = stored(
        pages.select(
            "page_id",
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            url_tokens(url).alias("tokens"),
        ),
        "urls",
    )
    matched = salted_left_join(
        parsed,
        _match_best_rules(parsed.select("tokens").distinct(), mined_rules),
        ["tokens"],
        ["page_id"],
    )
    site_rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    best_site_rule = F.coalesce(*site_rule_matches, F.lit(None).cast("array<string>"))
    return matched.select(
        "page_id",
        "host",
        "path",
        best_site_rule[0].alias("rule"),
        F.coalesce(best_site_rule[1], "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.concat(
            F.array_join("best.tokens", " & "), F.lit(" => "), "best.verdict"
        ).alias("mined_rule"),
        "best.confidence",
    )
