"""Catalog and account merges, the user sync, and snapshot commits."""

import pytest
from pyspark.sql import functions as F
from staffgate.plans import sync
from staffgate.sources.snapshots import SnapshotStore
from staffgate.sources.tables import SourceError, Tables, load_hr_extracts
from tests.conftest import data_dir

JOBS = {
    "upsert_departments": sync.upsert_departments,
    "disable_users": sync.disable_users,
    "upsert_users": sync.upsert_users,
}


def test_dry_run_writes_nothing(spark):
    base = data_dir("sf0.001")
    out = sync.sync_users(spark, base, dry_run=True)
    assert out.count() == Tables(spark, base).dir_users.count()


def test_sync_all_guard_aborts_before_writing(spark, tmp_path):
    base = data_dir("sf0.001")
    root = str(tmp_path / "dir")
    row = sync.run_sync_all(spark, base, target=root, max_fraction=0.0).collect()[0]
    assert row["aborted"] is True
    assert not (tmp_path / "dir").exists()
    row = sync.run_sync_all(spark, base, target=root, metadata=True).collect()[0]
    assert row["aborted"] is False and row["departments"] > 0
    store = SnapshotStore(spark, root)
    assert store.current_version() == 1
    assert store.read(table="users").count() and store.read(table="positions").count()


def test_missing_source_fails(spark, tmp_path):
    with pytest.raises(SourceError, match="hr_person"):
        load_hr_extracts(spark, str(tmp_path))
    counts = {r["table_name"]: r["row_count"] for r in load_hr_extracts(spark, data_dir("sf0.001")).collect()}
    assert counts["hr_person"] == 80 and len(counts) == 7


def test_failed_commit_keeps_previous_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "t"))
    store.commit(spark.range(3))
    bad = spark.range(3).select(F.expr("raise_error('boom')").alias("id"))
    with pytest.raises(Exception):
        store.commit(bad)
    assert store.current_version() == 1
    assert store.commit(spark.range(5)) == 2
    assert store.read().count() == 5
