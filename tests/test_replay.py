"""The replay of session requests against a loop that handles one request at a time, on made-up logs."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staffgate.operators import replay as replay_module
from staffgate.operators.replay import Replay, forked_sessions
from staffgate.sources.schemas import API_REQUESTS, AUTH_TOKENS, DIR_USERS

START = dt.datetime(2025, 12, 8)
SECOND = dt.timedelta(seconds=1)
FIELDS = ["seq", "at", "kind", "user_id", "cookie_access", "cookie_refresh", "new_access", "new_refresh"]


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


class Loop:
    """The same rules, one request after the other."""

    def __init__(self, tokens, active):
        self.rows, self.active, self.outcomes, self.calls = [dict(row) for row in tokens], active, {}, {}

    def first(self, token):
        return next((row for row in self.rows if row["token"] == token), None)

    def append(self, r, parent):
        created = r["at"].replace(microsecond=0)
        for kind, token, up, ttl in (("refresh", r["new_refresh"], parent, dt.timedelta(days=7)), ("access", r["new_access"], r["new_refresh"], dt.timedelta(minutes=30))):
            self.rows.append({
                "id": self.rows[-1]["id"] + 1, "user_id": r["user_id"], "token": token, "type": kind, "parent_token": up, "revoked": False,
                "consumed_at": None, "expires_at": created + ttl, "created_at": created, "updated_at": created,
            })

    def revoke(self, r):
        for row in self.rows:
            if row["token"] in (r["cookie_access"], r["cookie_refresh"]):
                row.update(revoked=True, consumed_at=r["at"] + 30 * SECOND, updated_at=r["at"])

    def judge(self, r):
        row = self.first(r["cookie_refresh"])
        if r["kind"] == "login":
            return "missing_token" if None in (r["user_id"], r["new_access"], r["new_refresh"]) else "accepted"
        if None in (r["cookie_access"], r["cookie_refresh"]) or r["kind"] == "refresh" and None in (r["new_access"], r["new_refresh"]):
            return "missing_token"
        if r["kind"] == "logout":
            if r["user_id"] not in self.active:
                return "unknown_user"
            return "revoked" if row is None or row["revoked"] else "owner_mismatch" if row["user_id"] != r["user_id"] else "accepted"
        if row is None:
            return "not_found"
        if row["revoked"] and (row["consumed_at"] is None or row["consumed_at"] < r["at"]):
            for held in self.rows:
                if held["user_id"] == row["user_id"] and not held["revoked"]:
                    held.update(revoked=True, consumed_at=r["at"], updated_at=r["at"])
            return "reuse"
        if row["expires_at"] < r["at"]:
            return "invalid"
        return "owner_mismatch" if row["user_id"] != r["user_id"] else "accepted" if r["user_id"] in self.active else "unknown_user"

    def run(self, requests):
        for r in sorted(requests, key=lambda r: (r["at"], r["seq"])):
            if r["kind"] == "api":
                row = self.first(r["cookie_access"])
                self.calls[r["seq"]] = "unknown" if row is None else "revoked" if row["revoked"] else "usable"
                continue
            outcome = self.outcomes[r["seq"]] = self.judge(r)
            if outcome == "accepted":
                if r["kind"] != "logout":
                    self.append(r, "" if r["kind"] == "login" else r["cookie_refresh"])
                if r["kind"] != "login":
                    self.revoke(r)
        return self


def made_up_log(seed, size, users=6):
    """Clients that go on from tokens of earlier requests, successful or not, and sometimes from a stranger's or an old one."""
    rng = random.Random(seed)
    tokens, known = [], []
    for n in range(12):
        owner, revoked = rng.randint(1, users), rng.choice([False, False, True, None])
        consumed = rng.choice([None, START - SECOND, START + 40 * SECOND]) if revoked else None
        expires = START + dt.timedelta(seconds=rng.choice([60, 9000]))
        pair = (f"a{n}", f"r{n}") if rng.random() < 0.9 else ("a0", "r0")
        known.append((owner, *pair))
        for kind, token in (("refresh", pair[1]), ("access", pair[0])):
            tokens.append({
                "id": len(tokens) + 1, "user_id": owner, "token": token, "type": kind, "parent_token": "", "revoked": revoked,
                "consumed_at": consumed, "expires_at": expires, "created_at": START - SECOND, "updated_at": START - SECOND,
            })
    requests, at = [], START
    for seq in rng.sample(range(1000, 1000 + 3 * size), size):
        at += dt.timedelta(seconds=rng.choice([0, 0, 1, 5, 20, 31, 90]), microseconds=rng.choice([0, 250_000]))
        kind = rng.choices(["login", "refresh", "logout", "api"], [2, 9, 1, 5])[0]
        owner, access, refresh = known[-1 - min(len(known) - 1, int(rng.expovariate(0.4)))]
        new = (f"a{seq}", f"r{seq}") if rng.random() < 0.93 else rng.choice(known)[1:]
        request = {
            "seq": seq, "at": at, "logged_at": at, "kind": kind, "user_id": owner if rng.random() < 0.95 else rng.choice([None, 1, 2, 99]),
            "cookie_access": access if rng.random() < 0.9 else rng.choice([None, refresh, rng.choice(known)[1]]),
            "cookie_refresh": refresh if rng.random() < 0.95 else rng.choice([None, access, "junk"]),
        }
        if kind in ("login", "refresh"):
            request |= {"new_access": new[0], "new_refresh": new[1] if rng.random() < 0.97 else None}
            known.append((owner, *new))
        requests.append({field: None for field in FIELDS} | request)
    return tokens, requests


@pytest.mark.parametrize("seed", range(3))
def test_replay_equals_one_request_at_a_time(spark, seed):
    tokens, requests = made_up_log(seed, 130)
    active = {1, 2, 3, 4, 5}
    loop = Loop(tokens, active).run(requests)
    users = [{"id": n, "username": str(n), "hashed_password": "x", "is_active": n in active, "created_at": START, "updated_at": START} for n in range(1, 8)]
    rows = frame(spark, API_REQUESTS, requests).repartition(3)
    replay = Replay(rows, frame(spark, AUTH_TOKENS, tokens), frame(spark, DIR_USERS, users))
    assert {row.seq: row.outcome for row in replay.outcomes.collect()} == loop.outcomes

    ledger = replay.ledger().orderBy("id").collect()
    assert [row.asDict() for row in ledger] == loop.rows

    calls = {r["seq"]: r for r in requests if r["kind"] == "api"}
    keys = spark.createDataFrame([(token,) for token in {r["cookie_access"] for r in calls.values()} - {None}], "token string")
    usable = {row.token: row for row in replay.validity(keys).collect()}
    for seq, r in calls.items():
        moment, row = (round((r["at"] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)), seq), usable.get(r["cookie_access"])
        known = row is not None and tuple(row.since) < moment
        found = "unknown" if not known else "revoked" if row.until is not None and tuple(row.until) < moment else "usable"
        assert found == loop.calls[seq], r

    branches = defaultdict(set)
    for row in loop.rows:
        if row["type"] == "refresh" and row["parent_token"]:
            branches[row["parent_token"]].add(row["token"])
    forks = {parent: (len(found), sum(token in branches for token in found)) for parent, found in branches.items() if len(found) > 1}
    found = forked_sessions(replay.ledger()).collect()
    assert {row.token: (row.branches, row.continued) for row in found} == forks


def test_one_long_chain_needs_few_rounds(spark):
    """Sixty rotations in a row; the fortieth comes from an account of another user, so that all after it present unknown tokens."""
    tokens = [{"id": 1, "user_id": 1, "token": "r0", "type": "refresh", "parent_token": "", "revoked": False, "expires_at": START + 9000 * SECOND,
               "created_at": START, "updated_at": START}]
    requests = [
        {"seq": n, "at": START + n * 60 * SECOND, "logged_at": START, "kind": "refresh", "user_id": 2 if n == 40 else 1, "cookie_access": f"a{n - 1}",
         "cookie_refresh": f"r{n - 1}", "new_access": f"a{n}", "new_refresh": f"r{n}"} for n in range(1, 61)
    ]
    users = [{"id": 1, "username": "kiosk", "hashed_password": "x", "is_active": True, "created_at": START, "updated_at": START}]
    outcomes = Replay(frame(spark, API_REQUESTS, requests), frame(spark, AUTH_TOKENS, tokens), frame(spark, DIR_USERS, users)).outcomes
    found = [row.outcome for row in outcomes.orderBy("seq").collect()]
    assert found == ["accepted"] * 39 + ["owner_mismatch"] + ["not_found"] * 20


def test_only_requests_that_others_depend_on_are_followed(spark, monkeypatch):
    """Two made-up sessions, whose last rotations nobody went on from; one request was logged twice."""
    followed = []

    def succeeded(nodes, follow=replay_module._succeeded):
        followed.append(sorted(row.seq for row in nodes.collect()))
        return follow(nodes)

    monkeypatch.setattr(replay_module, "_succeeded", succeeded)
    steps = [(1, "login", None, "x1"), (2, "refresh", "x1", "x2"), (3, "refresh", "x2", "x3"), (4, "login", None, "y1"), (5, "refresh", "y1", "y2"), (5, "refresh", "y1", "y2")]
    requests = [
        {"seq": seq, "at": START + seq * SECOND, "logged_at": START, "kind": kind, "user_id": 1, "cookie_access": old and f"a{old}",
         "cookie_refresh": old, "new_access": f"a{new}", "new_refresh": new} for seq, kind, old, new in steps
    ]
    users = [{"id": 1, "username": "kiosk", "hashed_password": "x", "is_active": True, "created_at": START, "updated_at": START}]
    outcomes = Replay(frame(spark, API_REQUESTS, requests), frame(spark, AUTH_TOKENS, []), frame(spark, DIR_USERS, users)).outcomes
    found = sorted((row.seq, row.outcome) for row in outcomes.collect())
    assert found == [(seq, "accepted") for seq in (1, 2, 3, 4, 5, 5, 5, 5)]
    assert followed and all(set(seqs) == {1, 2, 4} for seqs in followed)


def test_nothing_to_replay(spark):
    empty = frame(spark, API_REQUESTS, [])
    replay = Replay(empty, frame(spark, AUTH_TOKENS, []), frame(spark, DIR_USERS, []))
    assert replay.outcomes.count() == 0 and replay.ledger().where(F.lit(True)).count() == 0
