from hashlib import sha256

from loadstead.plans.landing import land_files, read_landed_metadata
from loadstead.schemas import SITE_FILES
from loadstead.sources.objects import ObjectFolder, read_drop_folder
from loadstead.sources.raw import read_raw
from tests.support import FEB, JAN, assert_same_rows, get_executed_plan, make_df

# Synthetic content with a byte order mark, a CRLF and invalid UTF-8.
SAMPLE_CONTENT = b"\xef\xbb\xbfa,b\r\n\xff\x00"


def make_versions_df(spark, *rows):
    columns = ("version_id", "file_path", "modified_at", "content")
    return make_df(
        spark,
        SITE_FILES,
        [dict(zip(columns, (version_id, *row))) for version_id, row in enumerate(rows)],
    )


def read_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_lands_exact_bytes_of_latest_version_and_blocks_path_traversal(spark, tmp_path):
    versions_df = make_versions_df(
        spark,
        ("t/a b.csv", FEB, b"same second, earlier id"),
        ("t/a_b.csv", FEB, SAMPLE_CONTENT),
        ("t/a b.csv", JAN, b"older"),
        ("empty", JAN, b""),
        ("copy.gz", JAN, SAMPLE_CONTENT),
        ("../../outside", JAN, b"x"),
        ("/absolute", JAN, b"x"),
    )
    assert land_files(versions_df, ObjectFolder(spark, str(tmp_path / "a b%20"))) == 3
    expected = {"t/a_b.csv": SAMPLE_CONTENT, "empty": b"", "copy.gz": SAMPLE_CONTENT}
    assert read_files(tmp_path) == {
        f"a b%20/landing/{key}": content for key, content in expected.items()
    }


def test_rerun_writes_only_new_or_changed_files(spark, tmp_path):
    folder = ObjectFolder(spark, str(tmp_path))
    land_files(
        make_versions_df(spark, ("kept", JAN, b"1"), ("changed", JAN, b"long and old")),
        folder,
    )
    updated_df = make_versions_df(
        spark, ("kept", JAN, b"1"), ("changed", FEB, b"new"), ("added", FEB, b"3")
    )
    assert read_landed_metadata(updated_df, folder).count() == 2
    assert [land_files(updated_df, folder), land_files(updated_df, folder)] == [2, 0]
    assert read_files(tmp_path / "landing") == {
        "kept": b"1",
        "changed": b"new",
        "added": b"3",
    }


def test_keys_unsupported_by_filesystem_are_stored_by_digest(spark, tmp_path, caplog):
    folder = ObjectFolder(spark, str(tmp_path))
    paths = ["a", "a/b", "c/d/e", "c", "n" * 300, "nul\0"]
    for content_prefix in (b"first", b"second"):
        for path in paths:
            land_files(
                make_versions_df(spark, (path, JAN, content_prefix + path.encode())),
                folder,
            )
    metadata_df = read_landed_metadata(
        make_versions_df(spark, *[(path, JAN, b"") for path in paths]), folder
    )
    expected = [(path, sha256(b"second" + path.encode()).hexdigest()) for path in paths]
    assert_same_rows(metadata_df.select("file_path", "content_sha"), expected)
    assert "stored under _by_digest/" in caplog.text


def test_reads_drop_folder_as_site_files_source(spark, tmp_path):
    (tmp_path / "my site/Team A").mkdir(parents=True)
    (tmp_path / "my site/Team A/Hourly Cost 100%.csv").write_bytes(SAMPLE_CONTENT)
    files_df = read_drop_folder(spark, str(tmp_path / "my site"))
    assert files_df.dtypes == SITE_FILES.dtypes
    land_files(files_df, ObjectFolder(spark, str(tmp_path / "objects")))
    assert read_files(tmp_path / "objects") == {
        "landing/Team_A/Hourly_Cost_100%.csv": SAMPLE_CONTENT
    }


def test_lands_empty_and_hidden_files_from_drop_folder(spark, tmp_path):
    files = {
        "empty.csv": b"",
        "_rates.csv": b"1",
        ".h.csv": b"2",
        "_archive/b.csv": b"3",
        "emptied.csv": b"4",
    }
    (tmp_path / "site/_archive/nothing").mkdir(parents=True)
    for contents in (files, files | {"emptied.csv": b""}):
        for name, content in contents.items():
            (tmp_path / "site" / name).write_bytes(content)
        land_files(
            read_drop_folder(spark, str(tmp_path / "site")),
            ObjectFolder(spark, str(tmp_path / "objects")),
        )
        assert read_files(tmp_path / "objects/landing") == contents


def test_shuffles_only_latest_content_and_parallelizes_object_io(
    spark, sample, tmp_path, as_if_large
):
    class SpyObjectFolder(ObjectFolder):
        def put(self, objects_df):
            captured_dfs.append(objects_df)
            return super().put(objects_df)

    files_df = read_raw(spark, sample, SITE_FILES)
    folder = SpyObjectFolder(spark, str(tmp_path))
    captured_dfs = []
    land_files(files_df, folder)
    plan = get_executed_plan(captured_dfs[0])
    assert (
        "Exchange" not in plan[plan.index("BroadcastHashJoin") : plan.index("FileScan")]
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        captured_dfs[0].rdd.getNumPartitions()
        == read_landed_metadata(files_df, folder).rdd.getNumPartitions()
        >= min(parallelism, 8)
    )
