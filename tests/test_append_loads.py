"""Tests for append-only loads against both target types."""

from dataclasses import replace

import pytest
from hypothesis import strategies as st

from loadstead.functions.clock import time_literal
from loadstead.functions.fingerprint import nullsafe_fingerprint
from loadstead.operators import delta
from loadstead.operators.frames import create_small_df
from loadstead.plans.append_loads import MultisetLoad, DeltaLoad, SnapshotLoad
from tests.support import JAN, assert_same_rows

DELTA_LOAD = DeltaLoad(table="lines", key="line_sha")
LOADS = {
    "delta": DELTA_LOAD,
    "once": replace(DELTA_LOAD, fingerprint=nullsafe_fingerprint, keep_repeats=False),
    "whole": SnapshotLoad(table="lines", key="line_sha"),
    "counted": MultisetLoad(table="lines", ignored=("b",)),
}


def extracts(spark, *rows):
    return create_small_df(
        spark, rows, "a string, b string, extracted_at timestamp_ntz"
    )


def load_and_collect(load, df, target, **options):
    load.create_target(df, target)
    load.load(df, target, **options)
    return target.read(load.table).drop("line_sha").collect()


VALUES = st.sampled_from([None, "", "x", "x||"])


def test_null_fingerprint_in_target_does_not_filter_out_new_rows(spark):
    source_df, target_df = (
        create_small_df(spark, keys, "sha string")
        for keys in ([["a"], ["b"]], [[None], ["b"]])
    )
    assert_same_rows(
        delta.new_rows(
            source_df.withColumn("insert_date", time_literal(JAN)), target_df, "sha"
        ),
        [("a", JAN)],
    )
