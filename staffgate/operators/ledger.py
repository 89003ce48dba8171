"""Session-token ledger: lookups, request judgements, revocations and rotations.

Lookups first semi-join the (large) ledger to the presented token strings, by
broadcast hashes and then by the strings themselves, so only matching rows are
shuffled and aggregated, however many strings are presented. Per-user work uses
partial aggregation, so the shared kiosk account that owns a large share of
all rows is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgate.functions.timestamps import ntz
from staffgate.functions.ids import assign_ids
from staffgate.functions.text import bearer_token
from staffgate.functions.tokens import decode, is_object, is_type, truncate_to_second
from staffgate.operators.marks import likely_in

GRACE_SECONDS = 30
REFRESH_TTL = dt.timedelta(days=7)
ACCESS_TTL = dt.timedelta(minutes=30)
LEDGER_COLUMNS = [
    "id", "user_id", "token", "type", "parent_token", "revoked", "consumed_at", "expires_at", "created_at",
    "updated_at",
]
LOOKUP_COLUMNS = ["id", "user_id", "type", "parent_token", "revoked", "consumed_at", "expires_at"]


def presented_tokens(log: DataFrame) -> DataFrame:
    """Distinct token strings a request log presents in cookies or bearer authorizations."""
    cols = [F.col("cookie_access"), F.col("cookie_refresh"), bearer_token("authorization")]
    keys = log.select(F.explode(F.array(*cols)).alias("token"))
    return keys.where(F.col("token").isNotNull()).distinct()


def first_rows_by_token(tokens: DataFrame, keys: DataFrame, columns: list[str] = LOOKUP_COLUMNS) -> DataFrame:
    """For each key present in the ledger, the lowest-id row with exactly that token."""
    hits = likely_in(tokens, "token", keys).join(keys.select("token"), "token", "left_semi")
    picked = hits.groupBy("token").agg(F.min_by(F.struct(*columns), F.col("id")).alias("_t"))
    return picked.select("token", *[F.col(f"_t.{c}").alias(c) for c in columns])


def lookup_tokens(keys: DataFrame, tokens: DataFrame) -> DataFrame:
    """Every key with ``found`` and its lowest-id ledger row (NULLs when absent)."""
    rows = first_rows_by_token(tokens, keys).withColumn("found", F.lit(True))
    return keys.select("token").join(rows, "token", "left").select(
        "token", F.coalesce("found", F.lit(False)).alias("found"), *LOOKUP_COLUMNS
    )


def with_ledger_row(requests: DataFrame, token_col: str, tokens: DataFrame, prefix: str = "t_") -> DataFrame:
    """Attach the lowest-id ledger row of each request's token as ``t_*`` columns."""
    keys = requests.select(F.col(token_col).alias("token")).where(F.col("token").isNotNull()).distinct()
    rows = first_rows_by_token(tokens, keys)
    rows = rows.select(F.col("token").alias("_tok"), *[F.col(c).alias(prefix + c) for c in LOOKUP_COLUMNS])
    return requests.join(rows, requests[token_col] == rows["_tok"], "left").drop("_tok")


def last_refresh_token(tokens: DataFrame) -> DataFrame:
    """Each user's newest refresh row by ``created_at``, ties by highest id."""
    cols = ["id", "token", "parent_token", "revoked", "consumed_at", "expires_at", "created_at"]
    picked = (
        tokens.where(F.col("type") == "refresh")
        .groupBy("user_id")
        .agg(F.max_by(F.struct(*cols), F.struct("created_at", "id")).alias("_t"))
    )
    return picked.select("user_id", "_t.*")


def access_status(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Judge token-validation requests: not_found, wrong_type, revoked, expired or valid."""
    req = requests.withColumn("_token", F.coalesce(F.col("cookie_access"), bearer_token("authorization")))
    j = with_ledger_row(req, "_token", tokens)
    status = (
        F.when(F.col("t_id").isNull(), F.lit("not_found"))
        .when(F.col("t_type") != "access", F.lit("wrong_type"))
        .when(F.col("t_revoked"), F.lit("revoked"))
        .when(F.col("t_expires_at") < F.col("at"), F.lit("expired"))
        .otherwise(F.lit("valid"))
    )
    return j.select("seq", F.col("t_id").alias("token_id"), status.alias("status"))


def refresh_status_column():
    """not_found, reuse, invalid (expired), grace or valid, from attached ``t_*`` columns."""
    revoked = F.coalesce(F.col("t_revoked"), F.lit(False))
    return (
        F.when(F.col("t_id").isNull(), F.lit("not_found"))
        .when(revoked & (F.col("t_consumed_at").isNull() | (F.col("t_consumed_at") < F.col("at"))), F.lit("reuse"))
        .when(F.col("t_expires_at") < F.col("at"), F.lit("invalid"))
        .when(revoked, F.lit("grace"))
        .otherwise(F.lit("valid"))
    )


def refresh_status(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Judge refresh requests; keeps the request columns and adds ``token_id``, ``owner_id``, ``status``."""
    j = with_ledger_row(requests, "cookie_refresh", tokens)
    return j.withColumn("status", refresh_status_column()).withColumnRenamed("t_id", "token_id").withColumnRenamed(
        "t_user_id", "owner_id"
    )


def reuse_incidents(statuses: DataFrame) -> DataFrame:
    """Per owner of reused refresh tokens: first request time, requests and distinct tokens."""
    reuse = statuses.where(F.col("status") == "reuse")
    return reuse.groupBy(F.col("owner_id").alias("user_id")).agg(
        F.min("at").alias("first_at"),
        F.count_distinct("seq").alias("requests"),
        F.count_distinct("token_id").alias("tokens"),
    )


def revoke_with_grace(
    tokens: DataFrame, requests: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Revoke every row of each presented token; ``consumed_at`` = latest request + grace.

    ``requests`` has ``token`` and ``at``. Returns the changed rows
    (``id, revoked, consumed_at, updated_at``) and the refused strings
    (``token, reason``) that have no ledger row.
    """
    latest = requests.where(F.col("token").isNotNull()).groupBy("token").agg(F.max("at").alias("_t"))
    hits = tokens.select("id", "token").join(latest, "token")
    changed = hits.select(
        "id",
        F.lit(True).alias("revoked"),
        F.timestamp_add("SECOND", F.lit(grace_seconds), F.col("_t")).alias("consumed_at"),
        F.col("_t").alias("updated_at"),
    )
    refused = latest.join(tokens.select("token"), "token", "left_anti").select(
        "token", F.lit("not_found").alias("reason")
    )
    return changed, refused


def revoke_users(tokens: DataFrame, breaches: DataFrame) -> DataFrame:
    """Revoke each breached user's unrevoked rows at the breach time, with no grace."""
    first = breaches.groupBy("user_id").agg(F.min("first_at").alias("_t"))
    open_rows = tokens.where(F.col("revoked") == F.lit(False)).select("id", "user_id")
    return open_rows.join(first, "user_id").select(
        "id", "user_id", F.lit(True).alias("revoked"), F.col("_t").alias("consumed_at"), F.col("_t").alias("updated_at")
    )


def apply_token_patches(tokens: DataFrame, patches: DataFrame) -> DataFrame:
    """Per matched row and field, the non-NULL value of the highest-seq patch; NULL keeps the value.

    ``patches`` has ``seq, at, token, revoked, consumed_at, expires_at``. Patches are
    reduced per token before touching the ledger. Returns only matched rows.
    """
    fields = ["revoked", "consumed_at", "expires_at"]
    per_token = patches.groupBy("token").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_p_{c}") for c in fields],
        F.max_by(F.col("at"), F.col("seq")).alias("_p_at"),
    )
    hits = tokens.join(per_token, "token")
    return hits.select(
        "id",
        *[F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) for c in fields],
        F.col("_p_at").alias("updated_at"),
    )


def pair_rows(logins: DataFrame, refresh_ttl=REFRESH_TTL, access_ttl=ACCESS_TTL) -> DataFrame:
    """Two ledger rows per login (``seq, user_id, at, access, refresh, parent``): a refresh token
    with the given parent and an access token whose parent is the refresh token."""
    created = truncate_to_second(F.col("at"))
    pair = F.array(
        F.struct(
            F.lit("refresh").alias("type"), F.col("refresh").alias("token"), F.col("parent").alias("parent_token"),
            (created + F.lit(refresh_ttl)).alias("expires_at"),
        ),
        F.struct(
            F.lit("access").alias("type"), F.col("access").alias("token"), F.col("refresh").alias("parent_token"),
            (created + F.lit(access_ttl)).alias("expires_at"),
        ),
    )
    rows = logins.select("seq", "user_id", created.alias("created_at"), F.inline(pair))
    return rows.select(
        "seq", "type", "user_id", "token", "parent_token", F.lit(False).alias("revoked"),
        F.lit(None).cast("timestamp_ntz").alias("consumed_at"), F.col("expires_at").cast("timestamp_ntz"),
        "created_at", F.col("created_at").alias("updated_at"),
    )


def session_pairs(logins: DataFrame, tokens: DataFrame, refresh_ttl=REFRESH_TTL, access_ttl=ACCESS_TTL) -> DataFrame:
    """``pair_rows`` with fresh ids above the ledger's."""
    return assign_ids(pair_rows(logins, refresh_ttl, access_ttl), ["seq", "type"], tokens.select("id"))


def apply_changes(tokens: DataFrame, changed: DataFrame, appended: DataFrame | None = None) -> DataFrame:
    """Next ledger: rows in ``changed`` (keyed by id) take its non-key columns; ``appended`` rows are added."""
    cols = [c for c in changed.columns if c != "id"]
    staged = changed.select("id", *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_hit"))
    out = tokens.join(staged, "id", "left").withColumns(
        {c: F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in cols}
    ).select(*LEDGER_COLUMNS)
    if appended is not None:
        out = out.unionByName(appended.select(*LEDGER_COLUMNS))
    return out


def subjects(tokens: DataFrame) -> DataFrame:
    """Distinct string ``sub`` claims of the ledger's decodable tokens.

    The payload is parsed once into its own column; the claim is then read from it.
    """
    parsed = tokens.select(decode(F.col("token"))["payload"].alias("_p"))
    p = F.when(is_object(F.col("_p")), F.col("_p"))
    sub = F.when(
        is_type(F.try_variant_get(p, "$.sub", "variant"), "STRING"), F.try_variant_get(p, "$.sub", "string")
    )
    return parsed.select(sub.alias("sub")).where(F.col("sub").isNotNull()).distinct()


def string_collisions(tokens: DataFrame) -> DataFrame:
    """Token strings on two or more rows, with sorted ids, owners and mixed revocation."""
    revoked = F.coalesce(F.col("revoked"), F.lit(False)).cast("int")
    groups = tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count_distinct("user_id").alias("user_count"),
        (F.min(revoked) != F.max(revoked)).alias("revoked_mixed"),
    )
    return groups.where(F.col("_n") >= 2).drop("_n")


def live_tokens_per_user(tokens: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user, unrevoked tokens still valid at ``as_of``: counts by type and latest expiry.

    A partial aggregation, so an account owning a large share of the ledger is combined
    map-side.
    """
    live = tokens.where(~F.coalesce(F.col("revoked"), F.lit(False)) & (F.col("expires_at") > ntz(as_of)))
    return live.groupBy("user_id").agg(
        F.count_if(F.col("type") == "refresh").alias("live_refresh"),
        F.count_if(F.col("type") == "access").alias("live_access"),
        F.max("expires_at").alias("latest_expiry"),
    )


def live_tokens_of_inactive(users: DataFrame, tokens: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Inactive accounts still holding unrevoked, unexpired tokens, with counts and latest expiry."""
    per_user = live_tokens_per_user(tokens, as_of)
    inactive = users.where(F.col("is_active") == F.lit(False)).select(F.col("id").alias("user_id"), "username")
    return inactive.join(per_user, "user_id").select(
        F.col("user_id").alias("id"), "username", "live_refresh", "live_access", "latest_expiry"
    )


def dormant_accounts(
    users: DataFrame, tokens: DataFrame, log: DataFrame, since: dt.datetime, until: dt.datetime
) -> DataFrame:
    """Active accounts with no session activity from ``since`` to ``until``; later activity is not looked at.

    Activity is any issued ledger row (``created_at``) or logged login, rotation or logout
    (``at``) claiming the account. Both sources are reduced to one latest time per user
    with partial aggregation before they meet the directory. ``last_activity`` is NULL for
    accounts never seen.
    """
    issued = tokens.where(F.col("created_at") <= ntz(until)).groupBy("user_id").agg(F.max("created_at").alias("_t"))
    requested = (
        log.where(F.col("kind").isin("login", "refresh", "logout") & F.col("user_id").isNotNull())
        .where(F.col("at") <= ntz(until))
        .groupBy("user_id")
        .agg(F.max("at").alias("_t"))
    )
    last = issued.unionByName(requested).groupBy("user_id").agg(F.max("_t").alias("last_activity"))
    accounts = users.where(F.col("is_active") == F.lit(True)).select(F.col("id").alias("user_id"), "username")
    joined = accounts.join(last, "user_id", "left")
    quiet = F.col("last_activity").isNull() | (F.col("last_activity") < ntz(since))
    return joined.where(quiet).select(F.col("user_id").alias("id"), "username", "last_activity")


def record_errors(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``errors``, the sorted codes of the record rules a row breaks.

    An empty parent token is valid (a login's refresh token), as are a NULL ``consumed_at`` and a NULL
    ``revoked``, which stands for false.
    """
    required = ("user_id", "token", "type", "parent_token", "expires_at", "created_at", "updated_at")
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in required]
    bad_type = F.when(~F.col("type").isin("access", "refresh"), F.lit("bad_value:type"))
    return tokens.withColumn("errors", F.array_sort(F.array_compact(F.array(bad_type, *missing))))
