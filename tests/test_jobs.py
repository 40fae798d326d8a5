"""Test running jobs by name from Python and the CLI."""

import json
import shutil
from dataclasses import replace
from datetime import date
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadstead.cli import main
from loadstead.jobs import REGULAR_JOBS
from loadstead.plans.ace_report import SOURCES
from loadstead.queries import QUERIES
from loadstead.schemas import CONFIGURATION_QUESTIONS, CONFIGURATIONS
from tests.support import FEB, JAN, assert_same_rows, write_source

JOB_NAMES = list(REGULAR_JOBS)


@pytest.fixture
def two_extracts(tmp_path):
    members = [
        {"member_recid": 1, "extracted_at": JAN},
        {"member_recid": 2, "extracted_at": FEB},
    ]
    return write_source(tmp_path / "source", member_list=members)


def test_cli_validates_and_sets_query_parameters(spark, tmp_path):
    source = write_source(
        tmp_path / "raw",
        member_list=[{"member_recid": 1, "inactive": "False", "extracted_at": JAN}],
    )
    args = [
        "query",
        "missing_timesheet_weeks",
        "--source",
        source,
        "--output",
        str(tmp_path / "weeks"),
    ]
    with pytest.raises(ValueError, match="it has first_week, week_count"):
        main([*args, "--set", "weeks=2"], spark)
    main([*args, "--set", "first_week=2025-01-06", "--set", "week_count=2"], spark)
    assert_same_rows(
        pq.read_table(tmp_path / "weeks").to_pylist(),
        [(1, date(2025, 1, 6), date(2025, 1, 13), 2, None)],
    )


def test_cli_runs_query_and_sql_commands(spark, two_extracts, tmp_path, capsys):
    main(
        [
            "query",
            "load_run_audit",
            "--source",
            two_extracts,
            "--output",
            str(tmp_path / "audit"),
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "audit")["target_rows"].to_pylist() == [1, 2]
    main(
        [
            "sql",
            "select sum(member_recid) * 111 from member_list",
            "--source",
            two_extracts,
        ],
        spark,
    )
    assert "333" in capsys.readouterr().out
