"""Renaming accounts to the username the sync looks for."""

import datetime as dt

from staffgate.operators.reconcile import username_repairs
from staffgate.plans.hr import leavers_of, roster_of
from staffgate.plans.reconcile import compare_extracts, second_accounts, second_accounts_of
from staffgate.plans.sync import repair_usernames
from staffgate.sources.snapshots import SnapshotStore
from staffgate.sources.tables import Tables
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 12, 8)


def test_repaired_accounts_are_no_longer_doubled(spark, tmp_path):
    base, target = data_dir("sf0.01"), str(tmp_path / "directory")
    t = Tables(spark, base)
    outcomes = {row.username: row for row in repair_usernames(spark, base, target, AS_OF).collect()}
    assert set(outcomes) == {row.username for row in second_accounts(spark, base).collect()}
    renamed = {row.user_id: name for name, row in outcomes.items() if row.outcome == "renamed"}
    assert renamed and all(row.user_id is None for row in outcomes.values() if row.outcome == "review")

    after = SnapshotStore(spark, target).read()
    left = second_accounts_of(compare_extracts(t, roster_of(t), leavers_of(t), after)).collect()
    assert {row.username for row in left} == {name for name, row in outcomes.items() if row.outcome == "review"}
    before = {row.id: row.asDict() for row in t.dir_users.collect()}
    expected = {n: row | ({"username": renamed[n], "updated_at": AS_OF} if n in renamed else {}) for n, row in before.items()}
    assert {row.id: row.asDict() for row in after.collect()} == expected


def test_doubtful_accounts_are_left_for_review(spark):
    """Made-up accounts: one clear case, then one for every reason not to rename."""
    second = spark.createDataFrame(
        [("11", [1]), ("22", [2, 3]), ("33", [4]), ("44", [5]), ("55", [5]), ("66", [6]), ("ana", [7]), ("Aná", [8])],
        "username string, existing_ids array<long>",
    )
    users = spark.createDataFrame(
        [(1, "1-1", True), (2, "2.2", True), (3, "2-2", True), (4, "3-3", False), (5, "4-4", True), (6, "Known ", True), (7, "a", True), (8, "b", True)],
        "id long, username string, is_active boolean",
    )
    found = username_repairs(second, users, spark.createDataFrame([("known",)], "username string")).collect()
    assert [(row.username, row.user_id) for row in found if row.outcome == "renamed"] == [("11", 1)] and len(found) == 8
