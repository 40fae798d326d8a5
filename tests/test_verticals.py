"""Tests for refreshing, merging and exporting the per-vertical tables."""

import csv
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from loadstead.operators.frames import create_small_df
from loadstead.operators.routing import Routes, union_tables
from loadstead.plans.vertical_export import export_verticals, build_member_index
from loadstead.schemas import TIMESHEET_ENTRIES, VERTICAL_COLUMNS
from loadstead.sources.csv_export import CsvExport
from loadstead.sources.raw import read_raw
from tests.support import ROUTES, assert_same_rows, make_df


def entries(spark, *rows):
    return make_df(
        spark,
        TIMESHEET_ENTRIES,
        [{"vertical": vertical, "member_name": name} for vertical, name in rows],
    )


def read_routed_members(store):
    return union_tables(store.read, ROUTES.tables).select("table_name", "member_name")


@pytest.fixture
def old(spark):
    return entries(spark, ("Bank", "old"), ("SOC-ISO", "old"), ("US CSP", "old"))


def is_sorted_nulls_first(names):
    return names == sorted(names, key=lambda name: (name is not None, name))


def test_member_index_matches_row_positions_from_standard_csv_reader(
    spark, awkward, tmp_path, old, as_if_large
):
    export = CsvExport(spark, str(tmp_path))
    entries_df = read_raw(spark, awkward, TIMESHEET_ENTRIES).repartition(4)
    export_verticals(old, ROUTES, export)
    export_verticals(entries_df, ROUTES, export)

    files, records = (
        sorted(Path(export.folder(), "table_name=bank_timesheet").glob("*.csv")),
        [],
    )
    for file in files:
        with file.open(encoding="utf-8", newline="") as stream:
            header, *data_rows = csv.reader(
                stream, quoting=csv.QUOTE_NOTNULL, strict=True
            )
        assert header == list(VERTICAL_COLUMNS)
        records += data_rows
    names = [record[0] for record in records]

    assert len(files) > 1 and is_sorted_nulls_first(names)
    string_casts = [f"string({column})" for column in VERTICAL_COLUMNS]
    assert_same_rows(
        records, entries_df.filter("vertical = 'Bank'").selectExpr(*string_casts)
    )
    row_ranges = [
        (name, names.index(name) + 1, names.index(name) + names.count(name))
        for name in set(names)
    ]
    assert_same_rows(
        build_member_index(export)
        .filter("table_name = 'bank_timesheet'")
        .drop("table_name"),
        row_ranges,
    )
    assert not Path(export.folder(), "table_name=us_csp_timesheet").exists()


def test_csv_export_round_trips_random_strings(spark, tmp_path):
    rng, tokens = random.Random(1), [
        *"a \",\n\r\\\0\t#é😀'",
        "\r\n",
        "\ufeff",
        "\u2028",
    ]
    values = [
        None if rng.random() < 0.1 else "".join(rng.choices(tokens, k=rng.randrange(4)))
        for _ in range(30_000)
    ]
    df = create_small_df(
        spark,
        zip(values[::2], values[1::2], "t" * 15_000),
        "a string, b string, folder string",
    )
    export = CsvExport(spark, str(tmp_path))
    export.replace(df, folder_per="folder")
    assert_same_rows(export.read(), df)


@pytest.mark.parametrize(
    "pairs",
    [[("a", "t"), ("a", "u")], [("a", "t"), ("b", "t")], [(None, "t")], [("a", None)]],
)
def test_rejects_ambiguous_routes(spark, pairs):
    with pytest.raises(ValueError):
        Routes.from_rows(
            create_small_df(spark, pairs, "value string, name string"), "vertical"
        )


def test_rejects_oversized_route_table(spark):
    with pytest.raises(ValueError, match="at most 1000 routes"):
        Routes.from_rows(
            spark.range(5000).selectExpr("string(id)", "string(id)"), "vertical"
        )
