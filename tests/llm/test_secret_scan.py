"""Tests for secret scanning. All credentials are synthetic test data."""

import hashlib
import random
import re

from loadstead.llm.queries import secret_findings
from loadstead.llm.secret_scan import find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ACCESS_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0ForThisTest1" * 2 + "xy"
BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def base_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_strong_findings_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n\n",
        "😀",
        "é",
    ]
    fragments += [
        "abc",
        "abcdef",
        "0123456789ab",
        "AKIA",
        "MADEUP00",
        ACCESS_ID,
        "f" * 23,
        "token=token:abcdefg",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 50_000)} secret={'ab' * 20}",
        "token=abcdef " * 5000,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert len(rows) == len(texts)
    for row, spans in zip(rows, map(base_spans, texts)):
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_weak_findings_require_nearby_complementary_match(spark):
    cases = {
        f"😀 {ACCESS_ID} {FAKE_SECRET}": [
            ("access", ACCESS_ID),
            ("opaque", FAKE_SECRET),
        ],
        "user=ann pwd=x9! host=db.invalid": [
            ("account", "ann"),
            ("passphrase", "x9!"),
            ("host", "db.invalid"),
        ],
        "ftp://files.invalid/a token: abcdefgh": [
            ("url", "ftp://files.invalid"),
            ("assign", "abcdefgh"),
        ],
        f"192.0.2.7:5432{' ' * 200}pin=1234": [
            ("socket", "192.0.2.7:5432"),
            ("passphrase", "1234"),
        ],
        f"192.0.2.7:5432{' ' * 201}pin=1234": [],
        f"{ACCESS_ID}\n \n{FAKE_SECRET}": [("access", ACCESS_ID)],
        f"{FAKE_SECRET} pwd=abc": [],
        "user=ann host=db.invalid": [],
        None: [],
    }
    texts = list(cases)
    docs = documents(spark, [*enumerate(texts), (1, texts[1]), (None, texts[1])])
    actual = [
        [
            (span.kind, texts[row.doc_id][span.value_start : span.end])
            for span in row.spans
        ]
        for row in sorted(find_secrets(docs).collect())
    ]
    assert actual == list(cases.values())


def test_empty_corpus_returns_no_findings(spark):
    assert find_secrets(documents(spark, [])).collect() == []
