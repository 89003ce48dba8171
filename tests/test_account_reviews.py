"""Reviews of accounts and ledger upkeep on built rows and on whole tables."""

import datetime as dt

from staffgate.operators import directory, ledger, lineage, reconcile
from staffgate.plans import ledger as ledger_jobs
from staffgate.plans import sync
from staffgate.sources.snapshots import SnapshotStore
from staffgate.sources.tables import Tables
from tests.conftest import data_dir

NOW = dt.datetime(2025, 12, 8)
USERS = "id long, username string, cpf_cnpj string, is_active boolean, updated_at timestamp_ntz"


def test_second_accounts_and_locked_out_staff(spark):
    users = spark.createDataFrame([
        (1, "111.222", None, False, NOW), (2, "ext.ana", "111-222", None, NOW), (3, "333", "333", None, NOW), (4, "444", None, True, NOW),
    ], USERS)
    roster = spark.createDataFrame([("111222", 10, "A"), ("333", 30, "B"), ("444", 40, "C")], "username string, person_id long, unit string")
    leavers = spark.createDataFrame([("333",), (None,)], "username string")
    second = reconcile.second_accounts(roster.where("username = '111222'"), users)
    assert [tuple(row) for row in second.collect()] == [("111222", 10, [1, 2], False)]
    assert [tuple(row) for row in reconcile.locked_out_staff(users, roster, leavers).collect()] == [(3, "333", NOW, 30, "B", True)]


def test_accounts_are_found_by_id_and_object_id(spark):
    users = spark.createDataFrame(
        [(1, "a", "X", True, "h1"), (2, "b", "X", True, "h2"), (3, "c", "Y", False, "h3")],
        "id long, username string, ms_oid string, is_active boolean, hashed_password string",
    )
    keys = spark.createDataFrame([("id", "2"), ("id", "3"), ("ms_oid", "X"), ("ms_oid", "x")], "by string, key string")
    found = directory.lookup_accounts(keys, users)
    assert "hashed_password" not in found.columns
    assert sorted(map(tuple, found.collect())) == [
        ("id", "2", True, 2, "b"), ("id", "3", False, None, None), ("ms_oid", "X", True, 1, "a"), ("ms_oid", "x", False, None, None),
    ]
    assert {row.hashed_password for row in directory.lookup_accounts(keys, users, with_hash=True).collect()} == {"h1", "h2", None}


def test_record_errors(spark):
    schema = "id long, user_id long, token string, type string, parent_token string, expires_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    rows = [(1, 1, "t", "access", "", NOW, NOW, NOW), (2, None, "t", "Access", None, NOW, NOW, NOW), (3, 1, "t", None, "", NOW, NOW, None)]
    checked = ledger.record_errors(spark.createDataFrame(rows, schema)).collect()
    assert {row.id: row.errors for row in checked} == {
        1: [], 2: ["bad_value:type", "missing:parent_token", "missing:user_id"], 3: ["missing:type", "missing:updated_at"],
    }


def test_sessions_are_archived_whole_and_once(spark, tmp_path):
    base, target = data_dir("sf0.001"), str(tmp_path / "ledger")
    as_of = dt.datetime(2025, 11, 1)
    archived = {row.id: row for row in ledger_jobs.archive_ended_sessions(spark, base, as_of, target=target).collect()}
    store, tokens = SnapshotStore(spark, target), Tables(spark, base).auth_tokens
    moved, rest = store.read(table="archived"), store.read(table="remaining")
    assert archived and {row.id for row in moved.collect()} == set(archived)
    assert sorted(moved.unionByName(rest).collect()) == sorted(tokens.collect())
    sessions = {}
    expiry = {row.id: row.expires_at for row in tokens.collect()}
    for row in lineage.session_roots(tokens).where("root_id is not null").collect():
        sessions.setdefault(row.root_id, []).append(row.id)
    ended = {root: ids for root, ids in sessions.items() if all(expiry[i] < as_of for i in ids)}
    assert {i: root for root, ids in ended.items() for i in ids} == {i: row.root_id for i, row in archived.items()}
    assert all(row.ended_at == max(expiry[i] for i in ended[row.root_id]) for row in archived.values())
    assert lineage.ended_sessions(rest, lineage.session_roots(rest), as_of).count() == 0


def test_audit_trail_explains_the_synced_directory(spark):
    base = data_dir("sf0.001")
    text = lambda value: str(value).lower() if isinstance(value, bool) else value or None
    before = {row.username: row for row in Tables(spark, base).dir_users.collect()}
    expected = set()
    for row in sync.sync_users(spark, base).collect():
        old = before.get(row.username)
        for field in reconcile.AUDITED:
            values = text(old[field]) if old else None, text(row[field])
            if values[0] != values[1]:
                expected.add((row.username, field, "UPDATE" if old else "INSERT", *values))
    trail = sync.sync_audit_trail(spark, base)
    assert expected and {tuple(row) for row in trail.collect()} == expected
