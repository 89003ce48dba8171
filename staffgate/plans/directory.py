"""Jobs over the directory and the request log: checks, admin batches and single sign-on."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgate.functions.text import clean_tax_id
from staffgate.operators import directory as D
from staffgate.operators import identity as I
from staffgate.operators import ledger as L
from staffgate.operators import requests as Q
from staffgate.operators.admin import apply_batch
from staffgate.rules import DEFAULT_AS_OF
from staffgate.runtime import fresh_dir, materialize
from staffgate.sources.snapshots import SnapshotStore
from staffgate.sources.tables import Tables


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts without their password hashes."""
    return D.active_users(Tables(spark, base).dir_users)


def accounts_without_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts that never had a real password hash."""
    return D.accounts_without_credentials(Tables(spark, base).dir_users)


def shared_emails(spark: SparkSession, base: str) -> DataFrame:
    """E-mail addresses held by more than one active account."""
    return D.shared_emails(Tables(spark, base).dir_users)


def directory_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Repeated unique values and tokens of unknown users."""
    t = Tables(spark, base)
    return D.key_violations(t.dir_users, t.dir_departments, t.dir_positions, t.auth_tokens)


def lookup_users(spark: SparkSession, base: str) -> DataFrame:
    """Every token subject resolved to one active account by tax id."""
    t = Tables(spark, base)
    return D.lookup_by(L.subjects(t.auth_tokens), "sub", t.dir_users, "cpf_cnpj")


def admin_flags(spark: SparkSession, base: str) -> DataFrame:
    """Whether each cleaned source tax id belongs to an active manager account."""
    t = Tables(spark, base)
    keys = t.hr_person.select(clean_tax_id("tax_id").alias("tax_id")).where(F.length("tax_id") > 0).distinct()
    return D.admin_flags(keys, t.dir_users)


def validate_user_records(spark: SparkSession, base: str) -> DataFrame:
    """Record-rule errors of every account-creation request."""
    return D.validate_records(Q.of_kind(Tables(spark, base).api_requests, "user_create", columns=Q.WITH_BODY))


def _commit_users(spark: SparkSession, nxt: DataFrame, label: str) -> SnapshotStore:
    store = SnapshotStore(spark, fresh_dir(spark, label))
    store.commit(nxt)
    return store


def import_users(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Create accounts from creation requests; write the next directory and the refusals."""
    t = Tables(spark, base)
    outcomes, nxt = D.import_users(Q.of_kind(t.api_requests, "user_create", columns=Q.WITH_BODY), t.dir_users, as_of)
    outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    store = _commit_users(spark, nxt, "import")
    outcomes.where(F.col("outcome") != "created").write.parquet(f"{store.root}-refused")
    return outcomes


def patch_users(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply partial account updates; write the next directory and the refused patches."""
    t = Tables(spark, base)
    nxt, refused = D.patch_users(Q.of_kind(t.api_requests, "user_patch", columns=Q.WITH_BODY), t.dir_users, as_of)
    store = _commit_users(spark, nxt, "patch")
    refused.write.parquet(f"{store.root}-refused")
    return store.read().select(
        "id", "username", "email", "full_name", "unit", "job", "branche", "manager", "cpf_cnpj",
        "profile_picture_url", "updated_at",
    )


def soft_delete_users(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Deactivate accounts named by deletion requests; write the next directory."""
    t = Tables(spark, base)
    outcomes, nxt = D.soft_delete(Q.of_kind(t.api_requests, "user_delete", columns=Q.WITH_BODY), t.dir_users, as_of)
    _commit_users(spark, nxt, "delete")
    return outcomes


def replace_password_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Bulk credential reset by id or e-mail; write the next directory."""
    t = Tables(spark, base)
    outcomes, nxt = D.password_resets(Q.of_kind(t.api_requests, "password_reset", columns=Q.WITH_BODY), t.dir_users)
    _commit_users(spark, nxt, "reset")
    return outcomes


def user_admin_batch(spark: SparkSession, base: str) -> DataFrame:
    """Apply the day's account creations, patches, deletions and password resets in request order; write the next directory."""
    t = Tables(spark, base)
    kinds = ("user_create", "user_patch", "user_delete", "password_reset")
    outcomes, nxt = apply_batch(Q.of_kind(t.day_requests, *kinds, columns=["seq", "at", "kind", "body"]), t.dir_users)
    _commit_users(spark, nxt, "admin")
    return outcomes


def search_users(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts whose names contain the display names seen at single sign-on."""
    t = Tables(spark, base)
    v = F.try_parse_json(F.col("body"))
    sso = Q.of_kind(t.api_requests, "sso", columns=Q.WITH_BODY)
    terms = sso.select(D.search_term(Q.field(v, "name")).alias("term"))
    terms = terms.where(F.col("term").isNotNull()).distinct()
    return D.name_matches(terms, t.dir_users, "username")


def lookup_accounts(spark: SparkSession, base: str, with_hash: bool = False) -> DataFrame:
    """The active account behind every account id and single sign-on object id in the request log."""
    t = Tables(spark, base)
    ids = t.api_requests.where(F.col("user_id").isNotNull()).select(F.lit("id").alias("by"), F.col("user_id").cast("string").alias("key"))
    identities = I.claims_to_identities(Q.of_kind(t.api_requests, "sso", columns=Q.WITH_BODY)).where(F.col("reason").isNull())
    oids = identities.select(F.lit("ms_oid").alias("by"), F.col("oid").alias("key"))
    return D.lookup_accounts(ids.unionByName(oids).distinct(), t.dir_users, with_hash)


def _identities(t: Tables) -> DataFrame:
    """Parsed claim documents, written once to the work folder for the matching steps."""
    return materialize(I.claims_to_identities(Q.of_kind(t.api_requests, "sso", columns=Q.WITH_BODY)), "identities")


def claims_to_identities(spark: SparkSession, base: str) -> DataFrame:
    """Identities of every logged single sign-on claim document."""
    return _identities(Tables(spark, base))


def resolve_identities(spark: SparkSession, base: str) -> DataFrame:
    """Match each accepted identity to an active account."""
    t = Tables(spark, base)
    return I.resolve_identities(_identities(t), t.dir_users).select("seq", "user_id", "matched_by", "candidates")


def run_sso_provisioning(
    spark: SparkSession, base: str, users: DataFrame | None = None, target: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> tuple[DataFrame, SnapshotStore]:
    """Claims to identities to accounts: quarantine rejected claims, commit the next directory."""
    t = Tables(spark, base)
    users = t.dir_users if users is None else users
    identities = _identities(t)
    resolved = I.resolve_identities(identities, users)
    outcomes, nxt = I.provision(resolved, users, as_of)
    store = SnapshotStore(spark, target or fresh_dir(spark, "sso"))
    store.commit(nxt)
    identities.where(F.col("reason").isNotNull()).write.parquet(f"{store.root}-quarantine")
    per_seq = identities.select("seq", "reason").join(outcomes.select("seq", "outcome"), "seq", "left").select(
        "seq", F.coalesce("reason", "outcome").alias("outcome")
    ).withColumn("is_new_user", F.col("outcome") == "created")
    return per_seq, store


def provision_identities(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Link or create accounts for resolved identities; commit the next directory."""
    t = Tables(spark, base)
    resolved = I.resolve_identities(_identities(t), t.dir_users)
    outcomes, nxt = I.provision(resolved, t.dir_users, as_of)
    outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    _commit_users(spark, nxt, "provision")
    return outcomes


def sso_provisioning(spark: SparkSession, base: str) -> DataFrame:
    """The single sign-on onboarding job, from logged claims to a written directory."""
    return run_sso_provisioning(spark, base)[0]


def reporting_date_context(spark: SparkSession, base: str) -> DataFrame:
    """Reporting-period labels of every day with requests."""
    days = Tables(spark, base).api_requests.select(F.to_date("at").alias("day")).distinct()
    return Q.date_context(days)


def daily_login_activity(spark: SparkSession, base: str) -> DataFrame:
    """Logins per day and unit, with distinct users."""
    t = Tables(spark, base)
    return Q.daily_logins(t.api_requests, t.dir_users)


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct users per day who logged in, rotated or logged out."""
    return Q.approx_daily_active_users(Tables(spark, base).api_requests)


def request_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """How late and how repeated request-log lines arrive, per kind."""
    return Q.arrival_lag(Tables(spark, base).api_requests)


def ingest_request_log(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the request log once per request, quarantine bad bodies, write the clean log by day."""
    t = Tables(spark, base, checked=True)
    root = target or fresh_dir(spark, "requests")
    rows = Q.with_body_check(t.api_requests).withColumn("day", F.to_date("at")).persist(StorageLevel.MEMORY_AND_DISK)
    rows.where(~F.col("body_ok")).write.parquet(f"{root}/quarantine")
    rows.where(F.col("body_ok")).drop("body_ok").write.partitionBy("day").parquet(f"{root}/clean")
    return rows.select("seq", "at", "logged_at", "kind", "user_id", "body_ok")
