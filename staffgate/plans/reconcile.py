"""Jobs that compare the roster with the directory without writing anything."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgate.operators import reconcile as C
from staffgate.operators.merge import without_account
from staffgate.plans.hr import leavers_of, roster_of, unit_lookup
from staffgate.rules import Rules
from staffgate.sources.tables import Tables


@dataclass
class Comparison:
    """The shared pieces of one comparison of the roster with the directory."""

    tables: Tables | None
    roster: DataFrame
    leaver_names: DataFrame
    new: DataFrame
    changed: DataFrame
    disable_accounts: DataFrame
    users: DataFrame

    @property
    def to_disable(self) -> DataFrame:
        return self.disable_accounts.select("id", "username")

    def change_set(self) -> DataFrame:
        return C.change_set(self.new, self.changed, self.to_disable)


def compare(t: Tables, rules: Rules = Rules()) -> Comparison:
    return compare_extracts(t, roster_of(t, rules), leavers_of(t, rules), t.dir_users)


def compare_extracts(t: Tables | None, roster_rows: DataFrame, leaver_rows: DataFrame, users: DataFrame) -> Comparison:
    """Compare raw roster and leaver extract rows with a directory snapshot."""
    roster = C.dedupe_roster(C.normalize_roster(roster_rows))
    leaver_names = C.cleaned_leaver_names(leaver_rows)
    return Comparison(
        tables=t,
        roster=roster,
        leaver_names=leaver_names,
        new=C.new_users(roster, users),
        changed=C.changed_users(roster, users),
        disable_accounts=C.accounts_to_disable(leaver_names, users),
        users=users,
    )


def directory_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """All accounts in the shape the sync compares."""
    return C.directory_snapshot(Tables(spark, base).dir_users)


def normalize_compare_columns(spark: SparkSession, base: str) -> DataFrame:
    """Roster rows with compared columns as non-NULL text."""
    return C.normalize_roster(roster_of(Tables(spark, base)))


def dedupe_roster(spark: SparkSession, base: str) -> DataFrame:
    """One roster row per cleaned username."""
    return compare(Tables(spark, base)).roster


def new_users(spark: SparkSession, base: str) -> DataFrame:
    """Roster users without an account."""
    return compare(Tables(spark, base)).new


def changed_users(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose compared fields differ from the roster."""
    return compare(Tables(spark, base)).changed


def users_to_disable(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts of leavers."""
    return compare(Tables(spark, base)).to_disable


def tagged_changes(t: Tables, rules: Rules = Rules()) -> DataFrame:
    """The change set from one aggregation over roster, accounts and leavers by username,
    with the account's stored unit kept as ``_stored_unit``."""
    groups = C.compare_by_username(roster_of(t, rules), leavers_of(t, rules), t.dir_users)
    return C.change_set_from_groups(groups)


def change_set(spark: SparkSession, base: str) -> DataFrame:
    """Accounts to create, update or disable, as one tagged table."""
    return tagged_changes(Tables(spark, base)).drop("_stored_unit")


def sync_summary(spark: SparkSession, base: str) -> DataFrame:
    """Dry-run counts of a user sync."""
    return C.sync_summary(tagged_changes(Tables(spark, base)))


def disable_guard(spark: SparkSession, base: str, max_fraction: float | None = None) -> DataFrame:
    """Share of active accounts a sync would disable."""
    t = Tables(spark, base)
    names = C.cleaned_leaver_names(leavers_of(t))
    return C.disable_guard(t.dir_users, C.users_to_disable(names, t.dir_users), max_fraction)


def roster_drift_by_unit(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per unit that tonight's sync would create, change or disable."""
    return C.drift_from_changes(tagged_changes(Tables(spark, base)))


def tax_id_spelling_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Tax ids with several raw spellings, and whether they reach roster and leavers."""
    t = Tables(spark, base)
    cmp = compare(t)
    return C.tax_id_spelling_conflicts(t.hr_person, cmp.roster, cmp.leaver_names)


def stale_directory_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Active accounts the source lists neither as staff nor as leavers."""
    t = Tables(spark, base)
    cmp = compare(t)
    return C.stale_accounts(t.dir_users, cmp.roster, cmp.leaver_names, t.hr_person)


def second_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts tonight's sync would create for people who already have one under another spelling."""
    return second_accounts_of(compare(Tables(spark, base)))


def second_accounts_of(cmp: Comparison) -> DataFrame:
    """The second accounts that the next sync of this comparison would create."""
    return C.second_accounts(without_account(cmp.new, cmp.users), cmp.users)


def locked_out_staff(spark: SparkSession, base: str) -> DataFrame:
    """Current staff whose accounts are inactive, which no sync reactivates."""
    cmp = compare(Tables(spark, base))
    return C.locked_out_staff(cmp.users, cmp.roster, cmp.leaver_names)


def map_dimension_ids(spark: SparkSession, base: str) -> DataFrame:
    """Directory unit and position ids of each deduplicated roster row's unit and job labels.

    Unit labels are matched ignoring case and trailing spaces, job labels exactly; an unknown
    label gives a NULL id. A label carried by several units maps to the lowest id, so every
    roster row appears once.
    """
    t = Tables(spark, base)
    units = unit_lookup(spark, base).groupBy(F.col("erp_id").alias("_unit")).agg(F.min("id").alias("unit_id"))
    positions = t.dir_positions.groupBy(F.col("erp_id").alias("job")).agg(F.min("id").alias("position_id"))
    return (
        compare(t).roster.join(units, F.upper(F.rtrim("unit")) == F.col("_unit"), "left")
        .join(positions, "job", "left")
        .select("username", "unit", "unit_id", "job", "position_id")
    )
