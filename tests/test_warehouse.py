import shutil

import pytest

from loadstead.session import SHARED_FOLDER_SETTING, run_concurrently, make_temp_path
from loadstead.sources.journal import Journal


def test_exactly_one_concurrent_writer_commits_each_journal_version(spark, tmp_path):
    for version in range(1, 12):
        committed = run_concurrently(
            spark,
            lambda writer: Journal(spark, str(tmp_path)).add(version, {"by": writer}),
            range(8),
        )
        assert committed.count(True) == 1
        assert Journal(spark, str(tmp_path)).latest() == (
            version,
            {"by": committed.index(True)},
        )


def test_temp_paths_are_unique_and_under_configured_shared_folder(spark):
    assert make_temp_path(spark, "x").startswith(spark.conf.get(SHARED_FOLDER_SETTING))
    assert make_temp_path(spark, "x") != make_temp_path(spark, "x")


def test_journal_size_grows_linearly_with_commits(spark, tmp_path):
    journal, sizes = Journal(spark, str(tmp_path)), {}
    for version in range(1, 129):
        record = {
            "folders": [f"data/{folder_id:032x}" for folder_id in range(version)],
            f"only now {version}": None,
        }
        journal.add(version, record)
        sizes[version] = sum(
            file.stat().st_size for file in tmp_path.glob("*/record.json")
        )
        if version in (1, 6, 127, 128):
            assert Journal(spark, str(tmp_path)).latest() == (version, record)
    assert sizes[128] < 5 * sizes[32]
