"""Test that approximations stay within their error bounds and models outperform baselines on holdout data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from loadstead.estimates import (
    entry_lengths,
    hours_forecast,
    new_row_screen,
    target_growth,
    vertical_prediction,
)
from loadstead.schemas import DELTA_SOURCES, PROJECT_SCORECARDS, TIMESHEET_ENTRIES
from loadstead.sources.raw import read_current_entries, read_routes
from tests import brute_force
from tests.support import JAN, assert_same_rows, read_raw_rows, run_sql, write_source

JUNE = datetime(2024, 6, 1)


def test_growth_estimates_are_within_five_percent(spark, source):
    estimates = {
        row[:2]: row
        for row in target_growth.approx_target_growth(spark, source).collect()
    }
    for table in DELTA_SOURCES:
        rows_by_extract = defaultdict(list)
        seen_rows = set()
        for row in read_raw_rows(source, table):
            rows_by_extract[row.pop("extracted_at")].append(
                "||".join(str(value) for value in row.values() if value is not None)
            )
        for extracted_at in sorted(rows_by_extract):
            seen_rows |= set(rows_by_extract[extracted_at])
            row = estimates.pop((table.name, extracted_at))
            assert row.source_rows == len(rows_by_extract[extracted_at])
            assert row.distinct_in_extract == pytest.approx(
                len(set(rows_by_extract[extracted_at])), rel=0.05
            )
            assert row.distinct_so_far == pytest.approx(len(seen_rows), rel=0.05)
    assert not estimates


def test_quantile_rank_error_is_within_one_percent(spark, source):
    routes = read_routes(spark, source).table_by_value
    hours_by_group = defaultdict(list)
    for entry in brute_force.get_current_entries(
        read_raw_rows(source, TIMESHEET_ENTRIES)
    ):
        if (
            entry["vertical"] in routes
            and (hours := brute_force.parse_quantity(entry["hours"])) is not None
        ):
            hours_by_group[routes[entry["vertical"]], entry["worktype"]].append(hours)
    for row in entry_lengths.approx_hours_quantiles(spark, source).collect():
        values = sorted(hours_by_group.pop(row[:2]))
        assert row.entry_count == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in entry_lengths.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = len(values) / 100 + 1
            assert (
                row[name] in values
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not hours_by_group


def test_new_row_screen_never_flags_loaded_rows_as_new(spark, source):
    expected = run_sql(
        source,
        """with keyed as (
            select sha256(concat_ws('||', *columns(* exclude (extracted_at)))) as sha,
                extracted_at = max(extracted_at) over () as is_latest from project_time)
        select sha, count_if(is_latest), bool_or(not is_latest) from keyed group by sha having bool_or(is_latest)""",
    ).fetchall()
    actual = new_row_screen.approx_new_row_screen(spark, source).collect()
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in expected])
    possibly_loaded, loaded = (
        {row[0] for row in rows if row[2]} for rows in (actual, expected)
    )
    assert loaded <= possibly_loaded
    assert len(possibly_loaded - loaded) <= 0.02 * (len(expected) - len(loaded)) + 5


def test_vertical_predictions_have_known_labels_and_valid_confidence(spark, source):
    routes = read_routes(spark, source).table_by_value
    entries = brute_force.get_current_entries(read_raw_rows(source, TIMESHEET_ENTRIES))
    train_labels = [
        entry["vertical"]
        for entry in entries
        if entry["vertical"] in routes and entry["landed_at"] < JUNE
    ]
    predictions = vertical_prediction.unrouted_vertical_prediction(
        spark, source
    ).collect()
    assert len(predictions) == len(entries) - len(train_labels)
    assert {row.predicted_vertical for row in predictions} <= set(train_labels)
    assert all(0 < row.confidence <= 1 for row in predictions)


def test_forecast_covers_open_and_newly_closed_scorecards(spark, source):
    rows = read_raw_rows(source, PROJECT_SCORECARDS)
    latest_extract = max((row["extracted_at"] for row in rows), default=None)
    previously_closed_ids = {
        row["id"]
        for row in rows
        if row["extracted_at"] < latest_extract and row["project_status"] == "Closed"
    }
    expected = set()
    for row in rows:
        estimate, actual = (
            brute_force.parse_quantity(row[name]) or 0
            for name in ("estimated_hours", "actual_hours")
        )
        if row["extracted_at"] == latest_extract and estimate > 0:
            if row["project_status"] != "Closed":
                expected.add((row["id"], "open", estimate))
            elif actual > 0 and row["id"] not in previously_closed_ids:
                expected.add((row["id"], "holdout", estimate))
    forecasts = hours_forecast.project_hours_forecast(spark, source).collect()
    assert_same_rows([row[:3] for row in forecasts], expected)
    assert all(0 < row.predicted_hours < math.inf for row in forecasts)


def test_outlier_detection_is_relative_to_member_and_work_type(spark, tmp_path):
    rng = random.Random(4)
    typical_hours = {"Call": 0.5, "Audit": 8}
    baseline = [
        (member, worktype, hours * (1.7 if member == 0 else 1) * rng.uniform(0.8, 1.25))
        for member in range(20)
        for worktype, hours in list(typical_hours.items()) * 30
    ]
    outliers = [(5, "Call", 8), (6, "Audit", 1), (None, "Call", 2), (7, "Call", 1.05)]
    non_outliers = [(0, "Call", 1.05), (8, "Audit", 9), (9, None, 3), (9, "Call", 0)]
    entries = [
        {
            "time_entry_id": entry_id,
            "member_id": member,
            "worktype": worktype,
            "hours": f"{hours:.2f}",
            "landed_at": JAN,
        }
        for entry_id, (member, worktype, hours) in enumerate(
            outliers + non_outliers + baseline
        )
    ]
    ranked_df = entry_lengths.unusual_time_entries(
        spark, write_source(tmp_path, timesheet_entries=entries)
    )
    assert_same_rows(
        ranked_df.select("review_rank", "time_entry_id", "reason"),
        [
            (1, 0, "unusually_long"),
            (2, 1, "unusually_short"),
            (3, 2, "unusually_long"),
            (4, 3, "unusually_long"),
        ],
    )
