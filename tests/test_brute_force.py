"""Queries without SQL checks, compared with plain-Python versions over the same rows."""

import base64
import datetime as dt
import hashlib
import hmac
import json
import unicodedata

import duckdb
import pytest

from staffgate.plans import directory, ledger
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 12, 8)
EPOCH = dt.datetime(1970, 1, 1)


def rows(base, table):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{base}/{table}.parquet'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def b64url(part):
    if not all(c.isalnum() or c in "-_" for c in part):
        return None
    try:
        return base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))
    except Exception:
        return None


def as_object(raw):
    if raw is None:
        return None
    try:
        value = json.loads(raw.decode("utf-8"))
    except Exception:
        return None
    return value if isinstance(value, dict) else None


def label(token, key, now):
    parts = token.split(".")
    if len(parts) != 3:
        return "malformed", None
    header, payload = as_object(b64url(parts[0])), as_object(b64url(parts[1]))
    if header is None or payload is None:
        return "malformed", payload
    exp = payload.get("exp", "missing")
    if exp != "missing" and (isinstance(exp, bool) or not isinstance(exp, (int, float))):
        return "malformed", payload
    mac = hmac.new(key, f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest()
    expected = base64.urlsafe_b64encode(mac).rstrip(b"=").decode()
    if header.get("alg") != "HS256" or parts[2] != expected:
        return "bad_signature", payload
    if exp == "missing" or exp < (now - EPOCH).total_seconds():
        return "expired", payload
    if payload.get("sub") is None:
        return "no_subject", payload
    return "ok", payload


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verify_token_claims(spark, scale):
    base = data_dir(scale)
    key = ledger.SIGNING_KEY.encode()
    expected = {}
    for r in rows(base, "auth_tokens"):
        status, payload = label(r["token"], key, AS_OF)
        sub = payload.get("sub") if payload else None
        expected[r["id"]] = (status, None if sub is None else str(sub))
    got = {r["id"]: (r["status"], r["sub"]) for r in ledger.verify_token_claims(spark, base).collect()}
    assert got == expected
    assert {s for s, _ in expected.values()} >= {"ok", "bad_signature", "expired"}


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def test_search_users(spark):
    base = data_dir("sf0.01")
    seen, terms = set(), set()
    for r in rows(base, "api_requests"):
        if r["kind"] != "sso" or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        try:
            body = json.loads(r["body"])
        except Exception:
            continue
        name = body.get("name") if isinstance(body, dict) else None
        if isinstance(name, str):
            term = name.split("|", 1)[0].strip()
            if term:
                terms.add(term)
    expected = set()
    for u in rows(base, "dir_users"):
        if u["is_active"] is not True:
            continue
        names = [fold(u[c]) for c in ("full_name", "first_name", "last_name") if u[c] is not None]
        for term in terms:
            if any(fold(term) in n for n in names):
                expected.add((term, u["id"]))
    got = {(r["term"], r["id"]) for r in directory.search_users(spark, base).collect()}
    assert got == expected and expected


def _key(value):
    return None if value is None else fold(value.rstrip(" "))


def test_import_users_decides_in_request_order(spark):
    base = data_dir("sf0.01")
    users = rows(base, "dir_users")
    active = [u for u in users if u["is_active"] is True]
    validity = {r["seq"]: r["valid"] for r in directory.validate_user_records(spark, base).collect()}
    requests = {}
    for r in rows(base, "api_requests"):
        if r["kind"] == "user_create":
            requests[r["seq"]] = r
    held = {"cpf_cnpj": set(), "email": set(), "username": set()}
    expected = {}
    for seq in sorted(requests):
        body = json.loads(requests[seq]["body"]) if validity[seq] else {}
        if not validity[seq]:
            expected[seq] = "invalid"
            continue
        cpf, email, username = body.get("cpf_cnpj"), body.get("email"), body.get("username")
        if any(_key(u["cpf_cnpj"]) == _key(cpf) for u in active if u["cpf_cnpj"] is not None):
            outcome = "cpf_taken"
        elif any(_key(u["email"]) == _key(email) for u in active if u["email"] is not None):
            outcome = "email_taken"
        elif not body.get("hashed_password"):
            outcome = "no_credential"
        elif any(_key(u["username"]) == _key(username) for u in users):
            outcome = "username_taken"
        elif _key(cpf) in held["cpf_cnpj"]:
            outcome = "cpf_taken"
        elif _key(email) in held["email"]:
            outcome = "email_taken"
        elif _key(username) in held["username"]:
            outcome = "username_taken"
        else:
            outcome = "created"
            held["cpf_cnpj"].add(_key(cpf))
            held["email"].add(_key(email))
            held["username"].add(_key(username))
        expected[seq] = outcome
    got = {r["seq"]: r["outcome"] for r in directory.import_users(spark, base).collect()}
    assert got == expected


LIMITS = {
    "username": 100, "cpf_cnpj": 20, "registration_number": 50, "hashed_password": 500, "profile_picture_url": 1000,
}
STRINGS = ["username", "email", "ms_oid", "full_name", "first_name", "last_name", "hashed_password", "unit", "job",
           "branche", "cpf_cnpj", "registration_number", "profile_picture_url"]


def record_errors(text):
    try:
        body = json.loads(text)
    except Exception:
        body = None
    if not isinstance(body, dict):
        return ["invalid_json"]
    errors = [f"missing:{f}" for f in ("username", "email", "cpf_cnpj") if body.get(f) is None]
    for f in STRINGS:
        v = body.get(f)
        if v is None:
            continue
        if not isinstance(v, str):
            errors.append(f"bad_type:{f}")
        elif len(v) > LIMITS.get(f, 255):
            errors.append(f"too_long:{f}")
    if body.get("manager") is not None and (isinstance(body["manager"], bool) or not isinstance(body["manager"], int)):
        errors.append("bad_type:manager")
    if body.get("is_active") is not None and not isinstance(body["is_active"], bool):
        errors.append("bad_type:is_active")
    return sorted(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_user_records(spark, scale):
    base = data_dir(scale)
    expected = {r["seq"]: record_errors(r["body"]) for r in rows(base, "api_requests") if r["kind"] == "user_create"}
    got = {r["seq"]: (list(r["errors"]), r["valid"]) for r in directory.validate_user_records(spark, base).collect()}
    assert got == {k: (v, not v) for k, v in expected.items()}
    assert any(v for v in expected.values()) and any(not v for v in expected.values())


def test_patch_users(spark):
    base = data_dir("sf0.01")
    users = {u["id"]: dict(u) for u in rows(base, "dir_users")}
    fields = [f for f in STRINGS if f != "hashed_password"] + ["manager"]
    active = {i: u for i, u in users.items() if u["is_active"] is True}
    patches = {}
    for r in rows(base, "api_requests"):
        if r["kind"] == "user_patch":
            patches[r["seq"]] = json.loads(r["body"])
    nxt = {i: dict(u) for i, u in users.items()}
    changed = set()
    for seq in sorted(patches):
        body = patches[seq]
        pid = body.get("id")
        if not isinstance(pid, int) or isinstance(pid, bool) or pid not in active:
            continue
        refused = False
        for f in ("cpf_cnpj", "email"):
            v = body.get(f)
            if f in body and v is not None and _key(v) != _key(active[pid][f]):
                if any(o != pid and _key(a[f]) == _key(v) for o, a in active.items() if a[f] is not None):
                    refused = True
        if refused:
            continue
        for f in fields:
            if f in body:
                v = body[f]
                v = None if v is None else (v if f == "manager" else (v if isinstance(v, str) else json.dumps(v)))
                if nxt[pid][f] != v:
                    changed.add(pid)
                nxt[pid][f] = v
    got = {r["id"]: r.asDict() for r in directory.patch_users(spark, base).collect()}
    for i, u in nxt.items():
        for f in ("username", "email", "full_name", "unit", "job", "branche", "manager", "cpf_cnpj"):
            assert got[i][f] == u[f], (i, f)
        assert (got[i]["updated_at"] == AS_OF) == (i in changed or users[i]["updated_at"] == AS_OF), i
    assert changed


def test_resolve_identities(spark):
    base = data_dir("sf0.01")
    ids = [r for r in directory.claims_to_identities(spark, base).collect() if r["reason"] is None]
    active = [u for u in rows(base, "dir_users") if u["is_active"] is True]
    expected = {}
    for i in ids:
        by_oid = sorted(u["id"] for u in active if u["ms_oid"] is not None and u["ms_oid"] == i["oid"])
        by_email = sorted(u["id"] for u in active if u["email"] is not None and _key(u["email"]) == _key(i["email"]))
        term = (i["name"] or "").split("|", 1)[0].strip()
        term = term or (i["preferred_username"] or "") or i["email"].split("@", 1)[0]
        by_name = sorted(
            u["id"] for u in active
            if term
            and any(u[c] is not None and fold(term) in fold(u[c]) for c in ("full_name", "first_name", "last_name"))
        )
        for how, hits in (("oid", by_oid), ("email", by_email), ("name", by_name)):
            if hits:
                expected[i["seq"]] = (hits[0], how, len(hits))
                break
        else:
            expected[i["seq"]] = (None, "none", 0)
    resolved = directory.resolve_identities(spark, base).collect()
    got = {r["seq"]: (r["user_id"], r["matched_by"], r["candidates"]) for r in resolved}
    assert got == expected
    assert {v[1] for v in expected.values()} == {"oid", "email", "name", "none"}


def test_approximate_aggregates_within_bounds(spark):
    base = data_dir("sf0.01")
    exact = {}
    for r in rows(base, "api_requests"):
        if r["kind"] in ("login", "refresh", "logout") and r["user_id"] is not None:
            exact.setdefault(r["at"].date(), set()).add(r["user_id"])
    got = {r["day"]: r["users"] for r in directory.approx_daily_active_users(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(u)) <= 0.05 * len(u) for d, u in exact.items())
    sessions = ledger.session_summary(spark, base).collect()
    by_state = {}
    for s in sessions:
        by_state.setdefault(s["state"], []).append(int((s["last_at"] - s["started_at"]).total_seconds()))
    for r in ledger.approx_session_duration_quantiles(spark, base).collect():
        values = sorted(by_state[r["state"]])
        assert r["sessions"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 1 + 0.01 * len(values)


def test_reporting_date_example(spark):
    from staffgate.operators.requests import date_context

    days = spark.createDataFrame([(dt.date(2023, 9, 14),)], "day date")
    r = date_context(days).collect()[0]
    assert (r["date_str"], r["last_week_start"], r["last_week_end"], r["month_label"], r["last_month"],
            r["last_month_iso"]) == ("September 14, 2023", "2023-09-04", "2023-09-10", "September 2023",
                                     "August 2023", "2023-08")


def bearer(value):
    if value is None or " " not in value:
        return None
    word, rest = value.split(" ", 1)
    return rest if word.lower() == "bearer" else None


def test_audit_requests(spark):
    base = data_dir("sf0.01")
    key = ledger.SIGNING_KEY.encode()
    first_row = {}
    for t in sorted(rows(base, "auth_tokens"), key=lambda r: r["id"]):
        first_row.setdefault(t["token"], t)
    accounts = {}
    for u in sorted(rows(base, "dir_users"), key=lambda r: r["id"]):
        if u["is_active"] is True and u["cpf_cnpj"] is not None:
            accounts.setdefault(_key(u["cpf_cnpj"]), u)
    expected, seen = {}, set()
    for r in rows(base, "api_requests"):
        if r["kind"] != "api" or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        token = r["cookie_access"] if r["cookie_access"] is not None else bearer(r["authorization"])
        user = None
        if token is None:
            outcome = "no_token"
        else:
            status, payload = label(token, key, r["at"])
            row = first_row.get(token)
            sub = payload.get("sub") if payload else None
            account = accounts.get(_key(str(sub))) if sub is not None else None
            if status != "ok":
                outcome = "invalid"
            elif payload.get("type") != "access":
                outcome = "wrong_type"
            elif row is None or row["revoked"] is True:
                outcome = "revoked"
            elif account is None:
                outcome = "unknown_user"
            elif r["requires_manager"] is True and account["manager"] != 1:
                outcome, user = "forbidden", account["id"]
            else:
                outcome, user = "allowed", account["id"]
        expected[r["seq"]] = (user, outcome)
    got = {r["seq"]: (r["user_id"], r["outcome"]) for r in ledger.audit_requests(spark, base).collect()}
    assert got == expected
    assert {o for _, o in expected.values()} >= {"no_token", "invalid", "revoked", "allowed"}


def test_sso_rerun_creates_nothing(spark, tmp_path):
    base = data_dir("sf0.01")
    first, store = directory.run_sso_provisioning(spark, base, target=str(tmp_path / "one"))
    outcomes = {r["outcome"] for r in first.collect()}
    assert "created" in outcomes and "linked_email" in outcomes
    again, _ = directory.run_sso_provisioning(spark, base, users=store.read(), target=str(tmp_path / "two"))
    assert again.where("outcome = 'created'").count() == 0
    nxt = store.read()
    assert nxt.select("id").distinct().count() == nxt.count()
