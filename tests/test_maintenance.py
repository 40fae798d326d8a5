from dataclasses import replace

import pytest

from loadstead.operators.frames import create_small_df
from loadstead.plans import maintenance
from loadstead.plans.append_loads import DeltaLoad, SnapshotLoad
from loadstead.schemas import MEMBER_LIST
from loadstead.sources.store import SchemaMismatchError, WriteConflictError
from tests.support import APR, FEB, JAN, MAR, assert_same_rows

DELTA_LOAD = DeltaLoad(table="staff", key="sha")
SNAPSHOT_LOAD = SnapshotLoad(table="staff", key="sha")


def make_staff_df(spark, *rows):
    return create_small_df(
        spark, rows, "name string, seen string, extracted_at timestamp_ntz"
    )


def test_backup_persists_across_loads_and_cannot_be_overwritten(spark):
    target = DELTA_LOAD.load_afresh(make_staff_df(spark, ("ann", "1", JAN)))
    maintenance.back_up(target, "staff", "january")
    DELTA_LOAD.load(make_staff_df(spark, ("bo", "1", FEB)), target)
    with pytest.raises(ValueError, match="already has a backup"):
        maintenance.back_up(target, "staff", "january")
    maintenance.restore(target, "staff", "january")
    assert_same_rows(target.read("staff").drop("sha"), [("ann", "1", JAN)])
    DELTA_LOAD.load(make_staff_df(spark, ("bo", "1", FEB), ("bo", "1", FEB)), target)
    summary_df = maintenance.summarise_runs(target.read("staff"), "sha").drop(
        "min_sha", "max_sha"
    )
    assert_same_rows(summary_df, [(JAN, 1, 1), (FEB, 2, 1)])


def test_compaction_handles_fingerprint_collisions_and_is_idempotent(spark):
    df = make_staff_df(
        spark,
        ("ann", None, JAN),
        ("ann", None, JAN),
        ("ann", None, MAR),
        (None, "ann", FEB),
    )
    target = SNAPSHOT_LOAD.load_afresh(df)
    for _ in range(2):
        maintenance.compact(SNAPSHOT_LOAD, target)
        assert_same_rows(
            target.read("staff"),
            [("ann", None, JAN, MAR, 2, 3), (None, "ann", FEB, FEB, 1, 1)],
        )


def test_incremental_load_after_compaction_matches_compacted_full_load(spark):
    df = make_staff_df(
        spark,
        ("ann", "1", JAN),
        ("ann", "1", FEB),
        ("ann", "1", FEB),
        (None, "1", FEB),
        ("ann", "1", MAR),
    )
    incremental_target = SNAPSHOT_LOAD.load_afresh(df.filter("month(extracted_at) = 1"))
    full_target = SNAPSHOT_LOAD.load_afresh(df)
    maintenance.compact(SNAPSHOT_LOAD, incremental_target)
    for _ in range(2):
        maintenance.CompactedLoad(table="staff").load(df, incremental_target)
    for target in (incremental_target, full_target):
        maintenance.compact(SNAPSHOT_LOAD, target)
    assert_same_rows(incremental_target.read("staff"), full_target.read("staff"))


def test_concurrent_load_during_compaction_is_not_lost(spark, monkeypatch):
    target = SNAPSHOT_LOAD.load_afresh(make_staff_df(spark, ("ann", "1", JAN)))
    original_stage = target.stage

    def stage_with_concurrent_load(df):
        monkeypatch.undo()
        SNAPSHOT_LOAD.load(make_staff_df(spark, ("bo", "1", FEB)), target)
        return original_stage(df)

    monkeypatch.setattr(target, "stage", stage_with_concurrent_load)
    with pytest.raises(WriteConflictError):
        maintenance.compact(SNAPSHOT_LOAD, target)
    assert target.read("staff").count() == 2


def test_load_after_fingerprint_migration_inserts_only_new_rows(spark):
    target = DELTA_LOAD.load_afresh(
        make_staff_df(spark, ("ann", "1", JAN), ("ann", "2", FEB))
    )
    new_load = replace(DELTA_LOAD, ignored=["seen"])
    mapping = maintenance.migrate_fingerprints(new_load, target).collect()
    assert_same_rows(
        [(row.insert_date, row.is_redundant) for row in mapping],
        [(JAN, False), (FEB, True)],
    )
    assert_same_rows(maintenance.migrate_fingerprints(new_load, target), mapping)
    new_load.load(make_staff_df(spark, ("ann", "3", APR), ("bo", "3", APR)), target)
    assert_same_rows(
        target.read("staff").drop("sha"),
        [("ann", "1", JAN), ("ann", "2", FEB), ("bo", "3", APR)],
    )


def test_load_raises_on_target_schema_mismatch(spark):
    target = SNAPSHOT_LOAD.load_afresh(make_staff_df(spark, ("ann", "1", JAN)))
    maintenance.compact(SNAPSHOT_LOAD, target)
    with pytest.raises(SchemaMismatchError):
        SNAPSHOT_LOAD.load(make_staff_df(spark, ("bo", "1", FEB)), target)


def test_ignoring_additional_columns_requires_migration(spark):
    target = DELTA_LOAD.load_afresh(make_staff_df(spark, ("ann", "1", JAN)))
    with pytest.raises(SchemaMismatchError, match="migrate it first"):
        replace(DELTA_LOAD, ignored=["seen"]).load(
            make_staff_df(spark, ("ann", "1", FEB)), target
        )


def test_retraction_backfills_skipped_rows_and_persists_after_redelivery(spark):
    valid_rows = [
        ("ann", "1", JAN),
        ("ann", "1", MAR),
        ("bo", None, MAR),
        ("bo", None, MAR),
        ("bo", None, APR),
    ]
    df = make_staff_df(
        spark, *valid_rows, ("ann", "1", FEB), (None, "bo", FEB), ("faulty", "1", FEB)
    )
    target = DELTA_LOAD.load_afresh(df)
    for _ in range(2):
        maintenance.retract(
            DELTA_LOAD, df.filter("month(extracted_at) > 2"), target, FEB
        )
        replace(DELTA_LOAD, source_name="delivered again").load(df, target)
        assert_same_rows(
            target.read("staff").drop("sha"), [valid_rows[0], *valid_rows[2:4]]
        )
    with pytest.raises(ValueError, match="no record of loading"):
        maintenance.retract(DELTA_LOAD, df, target, FEB.replace(day=1))
