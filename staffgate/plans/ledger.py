"""Jobs over the token ledger and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgate.functions import tokens as TK
from staffgate.functions.text import directory_key
from staffgate.functions.timestamps import micros
from staffgate.operators import ledger as L
from staffgate.operators import reconcile as C
from staffgate.operators import lineage as G
from staffgate.operators import requests as Q
from staffgate.operators.directory import active_by_id, first_active_by
from staffgate.operators.replay import Replay
from staffgate.operators.replay import forked_sessions as forks
from staffgate.plans.hr import leavers_of
from staffgate.rules import DEFAULT_AS_OF
from staffgate.runtime import fresh_dir, materialize
from staffgate.sources.snapshots import SnapshotStore
from staffgate.sources.tables import Tables

# Signing key of the current token generation, as UTF-8 text.
SIGNING_KEY = "fixture-signing-key-2025b-93d0af"


def _key(key: str | bytes) -> bytes:
    return key.encode("utf-8") if isinstance(key, str) else key


def lookup_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The ledger row behind every token string the request log presents."""
    t = Tables(spark, base)
    return L.lookup_tokens(L.presented_tokens(t.api_requests), t.auth_tokens)


def last_refresh_token(spark: SparkSession, base: str) -> DataFrame:
    """Each user's newest refresh token."""
    return L.last_refresh_token(Tables(spark, base).auth_tokens)


def verify_token_claims(
    spark: SparkSession, base: str, key: str | bytes = SIGNING_KEY, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Decode, check signature and expiry, and label every ledger token."""
    ledger = Tables(spark, base).auth_tokens
    cols = TK.verify(F.col("token"), _key(key), as_of)
    return ledger.select("id", *[c.alias(n) for n, c in cols.items()])


def access_token_status(spark: SparkSession, base: str) -> DataFrame:
    """Judge every token-validation request against the ledger snapshot."""
    t = Tables(spark, base)
    return L.access_status(Q.of_kind(t.api_requests, "validate", columns=Q.TOKEN_CHECK), t.auth_tokens)


def _refresh_statuses(t: Tables) -> DataFrame:
    return L.refresh_status(Q.of_kind(t.api_requests, "refresh", columns=Q.SESSION_CALL), t.auth_tokens)


def refresh_token_status(spark: SparkSession, base: str) -> DataFrame:
    """Judge every refresh request: valid, grace, reuse, invalid or not_found."""
    out = _refresh_statuses(Tables(spark, base))
    return out.select("seq", "token_id", F.col("owner_id").alias("user_id"), "status")


def reuse_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Users whose revoked refresh tokens were presented after the grace period."""
    return L.reuse_incidents(_refresh_statuses(Tables(spark, base)))


def audit(log: DataFrame, tokens: DataFrame, users: DataFrame, key: bytes) -> DataFrame:
    """Decide for each protected call whether it should have passed, and why not."""
    return _decide(L.with_ledger_row(log.withColumn("_token", Q.presented_token(log)), "_token", tokens), users, key)


def _decide(req: DataFrame, users: DataFrame, key: bytes) -> DataFrame:
    """Outcomes of calls whose token (``_token``) has its ledger row attached (``t_id``, ``t_revoked``)."""
    checked = TK.verify(F.col("_token"), key, F.col("at"))
    req = req.withColumns({"_sub": checked["sub"], "_type": checked["type"], "_status": checked["status"]})
    accounts = first_active_by(users, "cpf_cnpj", ["manager"])
    req = req.join(accounts, directory_key(F.col("_sub")) == accounts["_key"], "left")
    outcome = (
        F.when(F.col("_token").isNull(), F.lit("no_token"))
        .when(F.col("_status") != "ok", F.lit("invalid"))
        .when(~F.coalesce(F.col("_type") == "access", F.lit(False)), F.lit("wrong_type"))
        .when(F.col("t_id").isNull() | F.coalesce(F.col("t_revoked"), F.lit(False)), F.lit("revoked"))
        .when(F.col("a_id").isNull(), F.lit("unknown_user"))
        .when(
            F.coalesce(F.col("requires_manager"), F.lit(False)) & ~F.coalesce(F.col("a_manager") == 1, F.lit(False)),
            F.lit("forbidden"),
        )
        .otherwise(F.lit("allowed"))
    )
    return req.select(
        "seq",
        F.when(outcome.isin("forbidden", "allowed"), F.col("a_id")).alias("user_id"),
        outcome.alias("outcome"),
    )


def audit_requests(spark: SparkSession, base: str, key: str | bytes = SIGNING_KEY) -> DataFrame:
    """Audit every logged protected call."""
    t = Tables(spark, base)
    calls = Q.of_kind(t.api_requests, "api", columns=Q.PROTECTED_CALL)
    return audit(calls, t.auth_tokens, t.dir_users, _key(key))


def _replay(t: Tables) -> Replay:
    return Replay(t.day_requests, t.auth_tokens, t.dir_users)


def replay_session_requests(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replay the day's logins, rotations and logouts in order; write the ledger they leave.

    Unlike ``append_sessions``, ``apply_rotations`` and ``apply_logouts``, which judge a log against one snapshot, this
    accepts tokens that were issued earlier in the same log.
    """
    replay = _replay(Tables(spark, base))
    SnapshotStore(spark, target or fresh_dir(spark, "ledger")).commit(replay.ledger())
    return replay.outcomes.select("seq", "kind", "user_id", "outcome")


def access_at_call_time(spark: SparkSession, base: str, key: str | bytes = SIGNING_KEY) -> DataFrame:
    """Audit the day's protected calls against the ledger as it stood at each call."""
    t = Tables(spark, base)
    calls = Q.of_kind(t.day_requests, "api", columns=Q.PROTECTED_CALL)
    calls = calls.withColumns({"_token": Q.presented_token(calls), "_moment": F.struct(micros(F.col("at")).alias("at_us"), "seq")})
    keys = calls.select(F.col("_token").alias("token")).where("token is not null").distinct()
    usable = _replay(t).validity(keys).withColumnRenamed("token", "_tok")
    calls = calls.join(usable, F.col("_token") == F.col("_tok"), "left")
    known = F.when(F.col("since") < F.col("_moment"), F.lit(1))
    return _decide(calls.withColumns({"t_id": known, "t_revoked": F.col("until") < F.col("_moment")}), t.dir_users, _key(key))


def forked_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Refresh tokens that were rotated into several branches by the end of the day."""
    ledger = _replay(Tables(spark, base)).ledger().select("id", "user_id", "type", "token", "parent_token", "created_at")
    return forks(materialize(ledger, "ledger"))


def token_string_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Token strings stored on more than one ledger row."""
    return L.string_collisions(Tables(spark, base).auth_tokens)


def inactive_accounts_live_tokens(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Disabled accounts that still hold live tokens."""
    t = Tables(spark, base)
    return L.live_tokens_of_inactive(t.dir_users, t.auth_tokens, as_of)


def _logout_tokens(log: DataFrame) -> DataFrame:
    return log.select(F.explode(F.array("cookie_refresh", "cookie_access")).alias("token"), "at")


def revoke_tokens(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Revoke the tokens presented at logout with a grace period; write refused strings."""
    t = Tables(spark, base)
    logouts = Q.of_kind(t.api_requests, "logout", columns=Q.SESSION_CALL)
    changed, refused = L.revoke_with_grace(t.auth_tokens, _logout_tokens(logouts))
    refused.write.parquet(f"{target or fresh_dir(spark, 'revoke')}/refused")
    return changed


def revoke_user_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Breach response: revoke all unrevoked tokens of users caught reusing a refresh token."""
    t = Tables(spark, base)
    return L.revoke_users(t.auth_tokens, L.reuse_incidents(_refresh_statuses(t)))


def patch_tokens(spark: SparkSession, base: str, grace_seconds: int = L.GRACE_SECONDS) -> DataFrame:
    """Apply rotation-time patches (revoke with grace) to every matching ledger row."""
    t = Tables(spark, base)
    rot = Q.of_kind(t.api_requests, "refresh", columns=Q.SESSION_CALL).where(F.col("cookie_refresh").isNotNull())
    patches = rot.select(
        "seq", "at", F.col("cookie_refresh").alias("token"), F.lit(True).alias("revoked"),
        F.timestamp_add("SECOND", F.lit(grace_seconds), F.col("at")).alias("consumed_at"),
        F.lit(None).cast("timestamp_ntz").alias("expires_at"),
    )
    return L.apply_token_patches(t.auth_tokens, patches)


def _logins(log: DataFrame) -> DataFrame:
    return Q.of_kind(log, "login", columns=Q.SESSION_CALL).where(
        F.col("user_id").isNotNull() & F.col("new_access").isNotNull() & F.col("new_refresh").isNotNull()
    )


def append_sessions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load logged logins into the ledger as token pairs; write the next ledger snapshot."""
    t = Tables(spark, base)
    logins = _logins(t.api_requests).select(
        "seq", "user_id", "at", F.col("new_access").alias("access"), F.col("new_refresh").alias("refresh"),
        F.lit("").alias("parent"),
    )
    rows = L.session_pairs(logins, t.auth_tokens).persist(StorageLevel.MEMORY_AND_DISK)
    store = SnapshotStore(spark, target or fresh_dir(spark, "ledger"))
    store.commit(t.auth_tokens.unionByName(rows.select(*L.LEDGER_COLUMNS)))
    appended = store.read().join(rows.select("id", "seq"), "id")
    rows.unpersist()
    return appended.select(
        "seq", "type", "id", "user_id", "token", "parent_token", "revoked", "consumed_at", "expires_at", "created_at", "updated_at"
    )


def judge_rotations(log: DataFrame, tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of each rotation request, keeping its tokens."""
    judged = L.refresh_status(log, tokens)
    active = active_by_id(users)
    judged = judged.join(active, judged["user_id"] == active["_active_id"], "left")
    missing = (
        F.col("cookie_access").isNull() | F.col("cookie_refresh").isNull()
        | F.col("new_access").isNull() | F.col("new_refresh").isNull()
    )
    outcome = (
        F.when(missing, F.lit("missing_token"))
        .when(~F.col("status").isin("valid", "grace"), F.col("status"))
        .when(~F.col("owner_id").eqNullSafe(F.col("user_id")), F.lit("owner_mismatch"))
        .when(F.col("_active_id").isNull(), F.lit("unknown_user"))
        .otherwise(F.lit("accepted"))
    )
    return judged.withColumn("outcome", outcome).drop("_active_id")


def apply_rotations(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Accept or refuse every rotation; append new pairs, revoke old ones, write the next ledger."""
    t = Tables(spark, base)
    judged = judge_rotations(Q.of_kind(t.api_requests, "refresh", columns=Q.SESSION_CALL), t.auth_tokens, t.dir_users)
    accepted = judged.where(F.col("outcome") == "accepted")
    pairs = L.session_pairs(
        accepted.select(
            "seq", "user_id", "at", F.col("new_access").alias("access"), F.col("new_refresh").alias("refresh"),
            F.col("cookie_refresh").alias("parent"),
        ),
        t.auth_tokens,
    )
    revoked, _ = L.revoke_with_grace(t.auth_tokens, _logout_tokens(accepted))
    # Owners of reused refresh tokens lose every other open token at the first reuse.
    breached = L.revoke_users(t.auth_tokens, L.reuse_incidents(judged.where(F.col("outcome") == "reuse")))
    breached = breached.join(revoked.select("id"), "id", "left_anti").drop("user_id")
    store = SnapshotStore(spark, target or fresh_dir(spark, "ledger"))
    store.commit(L.apply_changes(t.auth_tokens, revoked.unionByName(breached), pairs))
    return judged.select("seq", "user_id", "outcome")


def judge_logouts(log: DataFrame, tokens: DataFrame, users: DataFrame) -> DataFrame:
    j = L.with_ledger_row(log, "cookie_refresh", tokens)
    active = active_by_id(users)
    j = j.join(active, j["user_id"] == active["_active_id"], "left")
    outcome = (
        F.when(F.col("cookie_access").isNull() | F.col("cookie_refresh").isNull(), F.lit("missing_token"))
        .when(F.col("_active_id").isNull(), F.lit("unknown_user"))
        .when(F.col("t_id").isNull() | F.coalesce(F.col("t_revoked"), F.lit(False)), F.lit("revoked"))
        .when(~F.col("t_user_id").eqNullSafe(F.col("user_id")), F.lit("owner_mismatch"))
        .otherwise(F.lit("accepted"))
    )
    return j.withColumn("outcome", outcome)


def apply_logouts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Accept or refuse every logout; revoke both tokens of accepted ones and write the next ledger."""
    t = Tables(spark, base)
    judged = judge_logouts(Q.of_kind(t.api_requests, "logout", columns=Q.SESSION_CALL), t.auth_tokens, t.dir_users)
    accepted = judged.where(F.col("outcome") == "accepted")
    revoked, _ = L.revoke_with_grace(t.auth_tokens, _logout_tokens(accepted))
    SnapshotStore(spark, target or fresh_dir(spark, "ledger")).commit(L.apply_changes(t.auth_tokens, revoked))
    return judged.select("seq", "user_id", "outcome")


def token_session_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Root and depth of every ledger row along its parent links."""
    return G.session_roots(Tables(spark, base).auth_tokens)


def _sessions(spark: SparkSession, base: str, as_of: dt.datetime) -> DataFrame:
    tokens = Tables(spark, base).auth_tokens
    return G.session_summary(tokens, G.session_roots(tokens), as_of)


def session_summary(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per login session: owner, span, rotations and how it ended."""
    return _sessions(spark, base, as_of)


def archive_ended_sessions(
    spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, retention_days: int = 0, target: str | None = None
) -> DataFrame:
    """Split the ledger into ended sessions and the rest, so that it does not grow for ever.

    A session has ended when all its tokens expired more than ``retention_days`` before ``as_of``; it moves
    as a whole. Tables ``archived`` and ``remaining`` become one version of ``target``. Returns the archived ids.
    """
    tokens = Tables(spark, base).auth_tokens
    ended = G.ended_sessions(tokens, G.session_roots(tokens), as_of - dt.timedelta(days=retention_days))
    ended = materialize(ended, "ended-sessions")
    SnapshotStore(spark, target or fresh_dir(spark, "ledger")).commit_tables({
        "archived": tokens.join(ended.select("id"), "id", "left_semi"),
        "remaining": tokens.join(ended.select("id"), "id", "left_anti"),
    })
    return ended


def validate_token_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Check every ledger row against the record rules; write good and bad rows to tables of their own."""
    checked = L.record_errors(Tables(spark, base).auth_tokens)
    valid = F.size("errors") == 0
    SnapshotStore(spark, target or fresh_dir(spark, "ledger")).commit_tables({
        "quarantine": checked.where(~valid),
        "valid": checked.where(valid).drop("errors").withColumn("revoked", F.coalesce("revoked", F.lit(False))),
    })
    return checked.select("id", "errors", valid.alias("valid"))


def approx_session_duration_quantiles(
    spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Approximate median, 90th and 99th percentile session length per end state."""
    return G.duration_quantiles(_sessions(spark, base, as_of))


DORMANT_AFTER = dt.timedelta(days=30)


def dormant_accounts(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active accounts without any session activity in the 30 days before ``as_of``."""
    t = Tables(spark, base)
    return L.dormant_accounts(t.dir_users, t.auth_tokens, t.api_requests, as_of - DORMANT_AFTER, as_of)


def leavers_with_live_tokens(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts tonight's sync will disable that still hold live tokens.

    Disabling an account leaves its tokens alone, so these sessions stay usable until they
    expire unless they are revoked together with the account.
    """
    t = Tables(spark, base)
    names = C.cleaned_leaver_names(leavers_of(t))
    to_disable = C.users_to_disable(names, t.dir_users).withColumnRenamed("id", "user_id")
    live = L.live_tokens_per_user(t.auth_tokens, as_of)
    return to_disable.join(live, "user_id").select(
        F.col("user_id").alias("id"), "username", "live_refresh", "live_access", "latest_expiry"
    )
