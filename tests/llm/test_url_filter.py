"""Tests for URL filtering and rule mining. All URLs are synthetic test data."""

import random
import re
from itertools import combinations

import pytest

from loadstead.llm.queries import SITE_RULES, url_verdicts
from loadstead.llm.url_filter import judge_urls, mine_rules
from tests.llm.corpus import documents, table
from tests.support import assert_same_rows

PAGES = "page_id bigint, url string"
EXAMPLES = "url string, unwanted boolean"


def tokens(url: str) -> frozenset[str]:
    parts = re.search("://(?P<host>[^/]*)(?P<path>.*)", url).groupdict()
    return frozenset(
        f"{name}:{word}"
        for name, part in parts.items()
        for word in re.findall("[a-z]+", part)
    )


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, bool]]:
    """Return URLs labelled unwanted when they contain both `free` and `bets`, with about 4% label noise."""
    rng, rows = random.Random(0), []
    for n in range(1500):
        prefix = rng.choice(["free", "city", "old", "my"])
        suffix = rng.choice(["bets", "maps", "books", "news"])
        unwanted = ((prefix, suffix) == ("free", "bets")) != (rng.random() < 0.04)
        rows.append(
            (f"https://{prefix}-{suffix}.test/{rng.choice(['en', 'de'])}/{n}", unwanted)
        )
    return rows


@pytest.fixture(scope="module")
def mined(spark, examples):
    return mine_rules(
        documents(spark, [*examples, ("https://unlabelled.test/", None)], EXAMPLES)
    )


def rules_by_brute_force(examples: list[tuple[str, bool]]) -> list[tuple]:
    baskets = [(tokens(url), unwanted) for url, unwanted in examples]
    candidates = {}
    distinct_baskets = {basket for basket, _ in baskets}
    for antecedent in {
        frozenset(c)
        for items in distinct_baskets
        for size in range(len(items))
        for c in combinations(items, size + 1)
    }:
        labels = [unwanted for basket, unwanted in baskets if antecedent <= basket]
        for verdict, label in (("block", True), ("allow", False)):
            support_count = labels.count(label)
            base_rate = sum(unwanted == label for _, unwanted in baskets) / len(baskets)
            if support_count >= 10 and support_count / len(labels) >= max(
                0.7, 1.05 * base_rate
            ):
                candidates[antecedent] = (
                    verdict,
                    support_count / len(labels),
                    support_count / len(baskets),
                )
    return [
        (sorted(antecedent), *rule)
        for antecedent, rule in candidates.items()
        if not any(
            other < antecedent and candidates[other][1] >= rule[1]
            for other in candidates
        )
    ]


def test_mined_rules_match_brute_force(examples, mined):
    assert_same_rows(mined.drop("rarest"), rules_by_brute_force(examples))


def test_mined_rules_for_long_urls_match_brute_force(spark):
    rng, rows = random.Random(1), []
    for _ in range(90):
        # The label is a noisy XOR of `x` and `y`, so neither is predictive on its own.
        xor_segments = [word for word in ("x/xx", "y/yy") if rng.random() < 0.5]
        url = "http://long.test/" + "/".join(
            xor_segments + [word for word in "abcdefgh" if rng.random() < 0.85]
        )
        rows += [
            (url, (len(xor_segments) == 1) != (rng.random() < 0.1))
            for _ in range(rng.randint(1, 4))
        ]
    expected = rules_by_brute_force(rows)
    assert max(len(tokens(url)) for url, _ in rows) == 14 and ["path:x", "path:yy"] in [
        rule[0] for rule in expected
    ]
    assert_same_rows(
        mine_rules(documents(spark, rows, EXAMPLES)).drop("rarest"), expected
    )


def test_blocks_token_combination_but_allows_individual_tokens(spark, mined):
    expected = {
        "http://FREE-bets.new.example/fr/1": "block",
        "http://bets.free.example/": "block",
        "http://free-maps.example/bets": "allow",
        "http://city-bets.example/": "allow",
        "http://free-bets.example.org/fr/1": "allow",
    }
    verdicts_df = judge_urls(
        documents(spark, enumerate(expected), PAGES), SITE_RULES, mined
    )
    assert [row.verdict for row in sorted(verdicts_df.collect())] == list(
        expected.values()
    )


def test_site_rules_handle_edge_case_urls(spark):
    cases = [
        (
            "https://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net", "example.net", "", None, "allow"),
        ("https://example.net?x=/", "example.net", "", None, "allow"),
        ("https://example.net:80/", "example.net:80", "/", None, "allow"),
        ("https://planet/", "planet", "/", None, "allow"),
        ("://net/\n://b/", "net", "/\n://b/", "net/", "block"),
        ("x://É.example.com/de/", "É.example.com", "/de/", "example.com/de/", "block"),
        ("x://example.com/de", "example.com", "/de", None, "allow"),
        (
            f"x://a.org/fr/{'long/' * 20_000}",
            "a.org",
            f"/fr/{'long/' * 20_000}",
            "org/fr/",
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = documents(spark, [(n, case[0]) for n, case in rows], PAGES)
    verdicts_df = judge_urls(
        pages, SITE_RULES, mine_rules(documents(spark, [], EXAMPLES))
    )
    assert_same_rows(
        verdicts_df.drop("mined_rule", "confidence"),
        [(n, *case[1:]) for n, case in rows],
    )


def test_mining_avoids_combinatorial_explosion_on_duplicate_long_urls(spark):
    long_url = "http://spam.test/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    rules = mine_rules(
        documents(spark, [(long_url, True)] * 30 + [(None, False)] * 30, EXAMPLES)
    ).collect()
    assert len(rules) == 66 and all(
        len(rule.tokens) == 1 and rule.verdict == "block" for rule in rules
    )
    assert {rule.tokens[0] for rule in rules} == tokens(long_url)


def test_mining_avoids_combinatorial_explosion_on_near_duplicate_long_urls(spark):
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    urls = [
        "http://spam.test/" + "/".join(word for word in words if word != omitted)
        for omitted in words
    ]
    rows = [(url, n > 0) for url in urls for n in range(5)] + [(None, False)] * 300
    rules = mine_rules(documents(spark, rows, EXAMPLES)).collect()
    assert len(rules) == 66 and all(
        len(rule.tokens) == 1 and rule.confidence == 0.8 for rule in rules
    )


def test_empty_input_returns_no_verdicts(spark, mined):
    assert judge_urls(documents(spark, [], PAGES), SITE_RULES, mined).collect() == []


def test_query_classifies_every_page(spark, sample):
    rows_by_id = {row.page_id: row for row in url_verdicts(spark, sample).collect()}
    for page in table(sample, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule, row = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        ), rows_by_id.pop(page["page_id"])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        assert row.verdict == (
            rule.verdict if rule else (row.mined_rule or "allow").split()[-1]
        )
    assert not rows_by_id
