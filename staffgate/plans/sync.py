"""The nightly directory sync: metadata catalogs, then accounts, written as snapshots.

``plan_user_sync`` builds the next directory as one lazy plan. ``run_user_sync``
and ``run_sync_all`` are the scheduled entry points: they read checked sources
(failing instead of syncing from a missing table), stop before writing when
the disable guard trips, hash initial secrets only for accounts that are really
created, and commit each next table as one all-or-nothing snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgate.functions import credentials
from staffgate.functions.timestamps import ntz
from staffgate.operators import merge as M
from staffgate.operators import reconcile as C
from staffgate.operators import roster as R
from staffgate.plans.hr import leavers_of
from staffgate.plans.reconcile import compare, second_accounts_of, tagged_changes
from staffgate.rules import DEFAULT_AS_OF, Rules
from staffgate.runtime import fresh_dir, materialize
from staffgate.sources.snapshots import SnapshotStore
from staffgate.sources.tables import Tables

SUMMARY_COLUMNS = ["new", "changed", "disabled", "upserted"]


def plan_user_sync(
    changes: DataFrame,
    users: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    iterations: int = credentials.DEFAULT_ITERATIONS,
    hashed_password: Column | None = None,
) -> DataFrame:
    """Next directory after inserts, updates, then disables, with a ``_change`` tag per row.

    ``changes`` is a change set ('new', 'changed', 'disabled' rows). Changed accounts take
    the roster's fields; a new username that equals an existing one ignoring case, accents
    and trailing spaces updates and reactivates that account instead of inserting; other
    new rows are inserted with a hash of the legacy secret. Disables come last and were
    chosen from the directory as it was. ``hashed_password`` is stored in place of the hash, for callers that hash later.
    """
    changed_rows = changes.where(F.col("action") == "changed")
    new_rows = changes.where(F.col("action") == "new")
    disabled_ids = changes.where(F.col("action") == "disabled").select("id")
    changed = M.roster_fields(changed_rows, keep=("id",)).withColumnRenamed("id", "_account_id").withColumns(
        {"_activate": F.lit(False), "_prio": F.lit(0)}
    )
    case_variants = M.match_ignoring_case(M.roster_fields(new_rows), users).withColumns(
        {"_activate": F.lit(True), "_prio": F.lit(1)}
    )
    both = changed.unionByName(case_variants)
    updates = both.groupBy("_account_id").agg(
        F.min_by(F.struct(*[c for c in both.columns if c != "_account_id"]), F.col("_prio")).alias("_u")
    ).select("_account_id", "_u.*")
    updated = M.apply_account_updates(users, updates, as_of, disabled_ids=disabled_ids)
    inserted_rows = M.without_account(new_rows, users)
    if hashed_password is None:
        hashed_password = credentials.hash_column(credentials.legacy_secret(F.col("username")), iterations)
    inserted = M.new_accounts(inserted_rows, users, hashed_password, as_of)
    return updated.unionByName(inserted)


def changes_of(t: Tables, rules: Rules = Rules()) -> DataFrame:
    """Tonight's change set computed in one pass and written once to the work folder, since
    the sync reads it several times."""
    return materialize(tagged_changes(t, rules).drop("_stored_unit"), "changes")


def _store(spark: SparkSession, target: str | None, label: str) -> SnapshotStore:
    return SnapshotStore(spark, target or fresh_dir(spark, label))


def commit_user_sync(
    spark: SparkSession, changes: DataFrame, users: DataFrame, target: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> tuple[int, DataFrame]:
    """Write the next directory to ``target`` as one snapshot; return its version and counts.

    The tagged plan is persisted so the snapshot and the counts come from the
    same rows, and each new account is hashed once.
    """
    tagged = plan_user_sync(changes, users, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        version = SnapshotStore(spark, target).commit(tagged.select(*M.USER_COLUMNS))
        counts = tagged.agg(
            F.count_if(F.col("_change") == "inserted").alias("inserted"),
            F.count_if(F.col("_was_updated")).alias("updated"),
            F.count_if(F.col("_change") == "disabled").alias("disabled"),
        ).collect()[0]
    finally:
        tagged.unpersist()
    return version, spark.createDataFrame([tuple(counts)], "inserted long, updated long, disabled long")


def metadata_plan(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = Rules()) -> tuple[DataFrame, DataFrame]:
    """Next department and position catalogs, each with a ``_change`` tag."""
    departments = M.upsert_departments(t.dir_departments, R.department_catalog(t.hr_department, rules), as_of)
    catalog = R.position_catalog(
        t.hr_person, t.hr_contract, t.hr_assignment, t.hr_department, t.hr_job_title, t.hr_company, t.hr_branch,
        rules,
    )
    positions = M.upsert_positions(t.dir_positions, catalog, as_of)
    return departments, positions


def tagged_catalogs(departments: DataFrame, positions: DataFrame) -> DataFrame:
    """Both catalogs as one table tagged ``catalog``."""
    return (
        departments.select(
            F.lit("department").alias("catalog"), "id", "erp_id", "name",
            F.lit(None).cast("long").alias("department_id"), F.lit(None).cast("string").alias("branch"),
            "created_at", "updated_at", "_change",
        )
        .unionByName(
            positions.select(
                F.lit("position").alias("catalog"), "id", "erp_id", "name", "department_id", "branch",
                "created_at", "updated_at", "_change",
            )
        )
    )


def run_sync_all(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    dry_run: bool = False,
    metadata: bool = False,
    max_fraction: float | None = None,
) -> DataFrame:
    """The scheduled job: optional metadata sync, then the guarded user sync.

    Sources are read with checked schemas, so a missing or malformed table fails
    the run. The catalogs and the accounts become one version of ``target``, whose marker is
    written last. With ``dry_run`` or a tripped guard no file is written. Returns one summary row.
    """
    t = Tables(spark, base, checked=True)
    tables = dict(zip(("departments", "positions"), metadata_plan(t, as_of), strict=True)) if metadata else {}
    changes = tagged_changes(t, Rules()).drop("_stored_unit").persist(StorageLevel.MEMORY_AND_DISK)
    staged = [table.persist(StorageLevel.MEMORY_AND_DISK) for table in tables.values()]
    try:
        summary = C.sync_summary(changes).collect()[0]
        disabled = changes.where(F.col("action") == "disabled").select("id", "username")
        aborted = bool(C.disable_guard(t.dir_users, disabled, max_fraction).collect()[0]["exceeds"])
        dept_count, pos_count = [table.where(F.col("_change").isNotNull()).count() for table in staged] or (None, None)
        if not dry_run and not aborted:
            users = plan_user_sync(materialize(changes, "changes"), t.dir_users, as_of).select(*M.USER_COLUMNS)
            catalogs = {name: table.drop("_change") for name, table in tables.items()}
            SnapshotStore(spark, target or fresh_dir(spark, "directory")).commit_tables(catalogs | {"users": users})
    finally:
        for table in (changes, *staged):
            table.unpersist()
    row = (
        summary["new"], summary["changed"], summary["disabled"], summary["upserted"], dept_count, pos_count, aborted,
    )
    return spark.createDataFrame(
        [row],
        "new long, changed long, disabled long, upserted long, departments long, positions long, aborted boolean",
    )


# Jobs of (spark, folder) ----------------------------------------------------------


def sync_users(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF, dry_run: bool = False) -> DataFrame:
    """Run the user sync and return the committed next directory (the input on a dry run)."""
    t = Tables(spark, base, checked=True)
    if dry_run:
        return t.dir_users
    store = _store(spark, None, "users")
    commit_user_sync(spark, changes_of(t), t.dir_users, store.root, as_of)
    return store.read()


def sync_audit_trail(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What the user sync would change in each account, value by value; the directory stays as it is.

    No password is hashed, since the hashes are not among the compared fields.
    """
    t = Tables(spark, base, checked=True)
    return C.value_changes(t.dir_users, plan_user_sync(changes_of(t), t.dir_users, as_of))


def commit_directory_changes(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply tonight's change set as one snapshot commit; report inserted, updated and disabled."""
    t = Tables(spark, base, checked=True)
    _, counts = commit_user_sync(spark, changes_of(t), t.dir_users, fresh_dir(spark, "users"), as_of)
    return counts


def sync_all(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled job with its defaults: no metadata, no guard, not a dry run."""
    return run_sync_all(spark, base)


def sync_metadata(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Upsert both catalogs (departments first), commit them, and return them tagged."""
    t = Tables(spark, base, checked=True)
    departments, positions = metadata_plan(t, as_of)
    store = SnapshotStore(spark, fresh_dir(spark, "catalogs"))
    store.commit_tables({"departments": departments.drop("_change"), "positions": positions.drop("_change")})
    dept, pos = (store.read(table=name).withColumn("_change", F.lit(None).cast("string")) for name in ("departments", "positions"))
    return tagged_catalogs(dept, pos).drop("_change")


def upsert_departments(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Next department catalog after merging the source's general departments."""
    t = Tables(spark, base)
    out = M.upsert_departments(t.dir_departments, R.department_catalog(t.hr_department), as_of)
    return out.drop("_change")


def upsert_positions(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Next position catalog after merging the source's open positions."""
    t = Tables(spark, base)
    return metadata_plan(t, as_of)[1].drop("_change")


def upsert_users(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Next directory after upserting every deduplicated roster row by username."""
    t = Tables(spark, base)
    cmp = compare(t)
    out = M.upsert_users(t.dir_users, cmp.roster, as_of, F.lit(credentials.NOT_SET))
    return out.select(
        "username", "full_name", "first_name", "last_name", "registration_number", "cpf_cnpj", "email", "unit",
        "job", "branche", "is_active", "hashed_password", "updated_at",
    )


def disable_users(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every account after deactivating those of cleaned leaver usernames."""
    t = Tables(spark, base)
    keys = C.cleaned_leaver_names(leavers_of(t)).where(F.col("username").isNotNull())
    return M.disable_accounts(t.dir_users, keys, as_of).select("id", "username", "is_active", "updated_at")


def repair_usernames(
    spark: SparkSession, base: str, target: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Give accounts the username the sync looks for, so that it updates them instead of creating second ones.

    Writes the next directory; accounts that are not renamed stay as they are.
    """
    cmp = compare(Tables(spark, base))
    repairs = materialize(C.username_repairs(second_accounts_of(cmp), cmp.users, cmp.roster), "repairs")
    renamed = repairs.where(F.col("outcome") == "renamed").select(F.col("user_id").alias("id"), F.col("username").alias("_renamed"))
    is_renamed = F.col("_renamed").isNotNull()
    after = cmp.users.join(renamed, "id", "left").withColumns({
        "username": F.coalesce("_renamed", "username"), "updated_at": F.when(is_renamed, ntz(as_of)).otherwise(F.col("updated_at")),
    })
    SnapshotStore(spark, target or fresh_dir(spark, "directory")).commit(after.select(*cmp.users.columns))
    return repairs


def initial_credentials(
    spark: SparkSession, base: str, iterations: int = credentials.DEFAULT_ITERATIONS
) -> DataFrame:
    """Salted hashes of the legacy secret for the accounts a sync would create, verified.

    Both steps are slow on purpose. They run on all cores and are written once, so readers of the result repeat neither.
    """
    t = Tables(spark, base)
    new = credentials.spread_for_hashing(compare(t).new.select("username"))
    secret = credentials.legacy_secret(F.col("username"))
    hashed = new.withColumn("hashed_password", credentials.hash_column(secret, iterations))
    return materialize(hashed.withColumn("verifies", credentials.verify_column(secret, F.col("hashed_password"))), "credentials")
