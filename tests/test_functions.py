"""Test fingerprints, text parsers and timestamp functions against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from loadstead.functions import text
from loadstead.functions.clock import local_day, time_literal
from loadstead.functions.fingerprint import (
    nullsafe_fingerprint,
    plain_fingerprint,
    row_shape,
)
from loadstead.functions.names import normal_name
from loadstead.operators.frames import create_small_df


@pytest.mark.parametrize(
    ("row", "plain", "nullsafe"),
    [
        (
            ("a", 2**40, date(2024, 1, 2)),
            "a||1099511627776||2024-01-02",
            "V1:aV13:1099511627776V10:2024-01-02",
        ),
        (("", -1, None), "||-1", "V0:V2:-1N"),
        ((" é😀", None, None), " é😀", "V3: é😀NN"),
        ((None, None, None), "", "NNN"),
    ],
)
def test_fingerprints_hash_documented_serialization(spark, row, plain, nullsafe):
    df = create_small_df(spark, [row], "`a.b` string, n bigint, day date")
    digests = df.select(
        plain_fingerprint(df.columns), nullsafe_fingerprint(df.columns)
    ).first()
    assert list(digests) == [
        sha256(serialized.encode()).hexdigest() for serialized in (plain, nullsafe)
    ]


def test_only_plain_fingerprint_has_collisions(spark):
    values = [None, "", "a", "|", "||", "a||", "a||a", "N", "V1:a"]
    df = create_small_df(
        spark, product(values, repeat=3), "a string, b string, c string"
    )
    plain_count, nullsafe_count, with_shape_count = df.agg(
        F.count_distinct(plain_fingerprint(df.columns)),
        F.count_distinct(nullsafe_fingerprint(df.columns)),
        F.count_distinct(plain_fingerprint(df.columns), row_shape(df.columns)),
    ).first()
    assert plain_count < nullsafe_count == with_shape_count == len(values) ** 3


@pytest.mark.parametrize(
    ("read", "readable", "unreadable"),
    [
        (
            text.read_quantity,
            {" 2.50 ": Decimal("2.5"), "-1": -1},
            ["1,5", "NaN", ".5", "1e1", "1\n", "\t1", "1234567"],
        ),
        (
            text.read_amount,
            {"$12,500.00": 12500, "75%": 75},
            ["40-60", "$ 5", "%", "1.234"],
        ),
        (
            text.read_integer,
            {" 007 ": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", "+1", "٣"],
        ),
        (
            text.read_iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", " 2024-02-29", "0000-01-01"],
        ),
        (
            text.read_date,
            {" 03/05/2024": date(2024, 3, 5)},
            ["13/05/2024", "3/5/2024", "TBD", "0000-00-00"],
        ),
        (text.folded, {" FALSE ": "false", "ÄKK": "ÄkK"}, []),
        (text.loose_form, {" US Tech / BPO": "ustechbpo", "Ü-1": "1"}, []),
        (normal_name, {"Ström,  ANN ": "ann ström", " , ": ""}, []),
    ],
)
def test_parsers_accept_only_supported_formats(spark, read, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    df = create_small_df(spark, [[value] for value in expected], "text string")
    assert dict(df.select("text", read("text")).collect()) == expected


def test_time_literal_preserves_instant_and_local_day_applies_timezone(spark):
    aware_timestamp = time_literal(
        datetime(2024, 3, 10, 8, 0, tzinfo=ZoneInfo("Asia/Kolkata"))
    )
    local_midnight = time_literal(datetime(2024, 1, 31, 18, 30))
    row = spark.range(1).select(aware_timestamp, local_day(local_midnight)).first()
    assert tuple(row) == (datetime(2024, 3, 10, 2, 30), date(2024, 2, 1))
