"""Compare the roster with the directory and tag what must change.

The roster side is deduplicated once per cleaned username; the comparisons
are equi-joins on the username (exact text), so each one is a single shuffle
of both sides on that key, and the three results share the same partitioning
when combined into the change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgate.functions.text import as_text, clean_tax_id, directory_key

COMPARED = ["full_name", "job", "department", "unit"]
ROSTER_COLUMNS = ["username", "full_name", "job", "department", "unit", "registration_number", "person_id"]
CHANGE_COLUMNS = [
    "action", "username", "id", "full_name", "job", "department", "unit", "registration_number", "is_active",
]


def directory_snapshot(users: DataFrame) -> DataFrame:
    """All accounts, inactive included, in comparison shape; ``branche`` holds the department."""
    return users.select(
        "id", "username", "full_name", "is_active", "unit", "job", F.col("branche").alias("department")
    )


def normalize_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the named columns to text and replace NULL by ''. Absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: as_text(c) for c in present})


def normalize_roster(roster: DataFrame) -> DataFrame:
    """Roster rows with the key and compared columns as non-NULL text (repeats kept)."""
    return normalize_columns(roster, ["username", *COMPARED]).select(*ROSTER_COLUMNS)


def dedupe_roster(normalized: DataFrame) -> DataFrame:
    """One row per cleaned username: the greatest by person id, then job, then department."""
    cleaned = normalized.withColumn("username", clean_tax_id("username"))
    order = F.struct("person_id", "job", "department")
    picked = cleaned.groupBy("username").agg(F.max_by(F.struct(*ROSTER_COLUMNS), order).alias("_row"))
    return picked.select("_row.*")


def cleaned_leaver_names(leavers: DataFrame) -> DataFrame:
    """Distinct cleaned leaver usernames, as one column ``username``."""
    return leavers.select(clean_tax_id("username").alias("username")).distinct()


def new_users(roster: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicated roster rows whose username matches no account exactly, active or not."""
    return roster.join(users.select("username"), "username", "left_anti")


def changed_users(roster: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts whose name, job, department or unit differs from the roster (case-sensitive, NULL = '')."""
    stored = normalize_columns(
        users.select(
            "id", "username", "is_active",
            *[F.col("branche" if c == "department" else c).alias(f"_old_{c}") for c in COMPARED],
        ),
        [f"_old_{c}" for c in COMPARED],
    )
    joined = roster.join(stored, "username")
    differs = None
    for c in COMPARED:
        cond = F.col(c) != F.col(f"_old_{c}")
        differs = cond if differs is None else differs | cond
    return joined.where(differs).select(
        "id", "username", "full_name", "job", "department", "unit", "registration_number", "is_active"
    )


def accounts_to_disable(leaver_names: DataFrame, users: DataFrame) -> DataFrame:
    """Whole active account rows whose username equals a cleaned leaver username."""
    return users.where(F.col("is_active")).join(leaver_names, "username", "left_semi")


def users_to_disable(leaver_names: DataFrame, users: DataFrame) -> DataFrame:
    """Active accounts of leavers, once each; absence from the roster disables nobody."""
    return accounts_to_disable(leaver_names, users).select("id", "username")


def change_set(new: DataFrame, changed: DataFrame, disabled: DataFrame) -> DataFrame:
    """One tagged table of 'new', 'changed' and 'disabled' accounts."""
    tagged_new = new.select(
        F.lit("new").alias("action"), "username", F.lit(None).cast("long").alias("id"),
        "full_name", "job", "department", "unit", "registration_number", F.lit(True).alias("is_active"),
    )
    tagged_changed = changed.select(
        F.lit("changed").alias("action"), "username", "id",
        "full_name", "job", "department", "unit", "registration_number", "is_active",
    )
    tagged_disabled = disabled.select(
        F.lit("disabled").alias("action"), "username", "id", F.lit(False).alias("is_active")
    )
    return tagged_new.unionByName(tagged_changed).unionByName(tagged_disabled, allowMissingColumns=True).select(
        *CHANGE_COLUMNS
    )


def sync_summary(changes: DataFrame) -> DataFrame:
    """One row of dry-run counts: new, changed, disabled and upserted (new plus changed)."""
    counts = changes.agg(
        F.count_if(F.col("action") == "new").alias("new"),
        F.count_if(F.col("action") == "changed").alias("changed"),
        F.count_if(F.col("action") == "disabled").alias("disabled"),
    )
    return counts.withColumn("upserted", F.col("new") + F.col("changed"))


def disable_guard(users: DataFrame, to_disable: DataFrame, max_fraction: float | None = None) -> DataFrame:
    """Share of active accounts about to be disabled and whether it exceeds ``max_fraction``.

    Both counts come from one aggregation over a tagged union, so no join of
    one-row results is needed. With no limit the guard never trips.
    """
    tagged = users.select(F.col("is_active").alias("_active"), F.lit(False).alias("_disable")).unionByName(
        to_disable.select(F.lit(None).cast("boolean").alias("_active"), F.lit(True).alias("_disable"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_active")).alias("active_users"), F.count_if(F.col("_disable")).alias("to_disable")
    )
    fraction = F.try_divide(F.col("to_disable").cast("double"), F.col("active_users").cast("double"))
    out = counts.withColumn("fraction", F.when(F.col("active_users") > 0, fraction))
    if max_fraction is None:
        exceeds = F.lit(False)
    else:
        exceeds = F.coalesce(F.col("fraction") > F.lit(float(max_fraction)), F.lit(False))
    return out.withColumn("exceeds", exceeds)


def tax_id_spelling_conflicts(person: DataFrame, roster: DataFrame, leaver_names: DataFrame) -> DataFrame:
    """Tax ids spelled more than one way, with whether they reach the roster and the leavers.

    Rows are first reduced to distinct (cleaned, raw) spellings with counts, so
    the final grouping handles one row per spelling, never one per person.
    """
    spellings = (
        person.where(F.col("tax_id").isNotNull())
        .groupBy(clean_tax_id("tax_id").alias("cleaned_tax_id"), "tax_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    groups = (
        spellings.groupBy("cleaned_tax_id")
        .agg(
            F.array_sort(F.collect_list("tax_id")).alias("spellings"),
            F.sum("_n").cast("long").alias("person_count"),
        )
        .where(F.size("spellings") >= 2)
    )
    in_roster = roster.select(F.col("username").alias("cleaned_tax_id"), F.lit(True).alias("in_roster"))
    in_leavers = leaver_names.select(F.col("username").alias("cleaned_tax_id"), F.lit(True).alias("in_leavers"))
    return (
        groups.join(in_roster, "cleaned_tax_id", "left")
        .join(in_leavers, "cleaned_tax_id", "left")
        .select(
            "cleaned_tax_id", "spellings", "person_count",
            F.coalesce("in_roster", F.lit(False)).alias("in_roster"),
            F.coalesce("in_leavers", F.lit(False)).alias("in_leavers"),
        )
    )


def stale_accounts(users: DataFrame, roster: DataFrame, leaver_names: DataFrame, person: DataFrame) -> DataFrame:
    """Active accounts neither on the roster nor among leavers, which no sync will disable."""
    active = users.where(F.col("is_active")).select("id", "username", "cpf_cnpj")
    stale = active.join(roster.select("username"), "username", "left_anti").join(
        leaver_names, "username", "left_anti"
    )
    known = person.select(clean_tax_id("tax_id").alias("username")).where(F.col("username").isNotNull()).distinct()
    return stale.join(known.withColumn("known_person", F.lit(True)), "username", "left").select(
        "id", "username", "cpf_cnpj", F.coalesce("known_person", F.lit(False)).alias("known_person")
    )


def compare_by_username(roster_rows: DataFrame, leaver_rows: DataFrame, users: DataFrame) -> DataFrame:
    """The whole comparison as one aggregation keyed by username.

    Normalized roster rows (under their cleaned username), accounts and cleaned leaver
    usernames are tagged and unioned, then grouped once by username: each group holds
    the de-duplicated roster row (greatest by person id, job, department), the account
    with that exact username, and whether a leaver has it. All three inputs are shuffled
    once, together, and no group can be large because usernames are unique per source.
    Returns one row per username with ``_r`` (roster struct), ``_a`` (account struct) and
    ``_leaver``.
    """
    r = normalize_roster(roster_rows).withColumn("username", clean_tax_id("username"))
    roster_part = r.select(
        "username",
        F.struct(*[c for c in ROSTER_COLUMNS if c != "username"]).alias("_rv"),
        F.struct("person_id", "job", "department").alias("_ro"),
    )
    account = F.struct(
        "id", "is_active", "unit",
        *[as_text(F.col("branche" if c == "department" else c)).alias(f"old_{c}") for c in COMPARED],
    )
    account_part = users.select("username", account.alias("_av"))
    leaver_part = leaver_rows.select(clean_tax_id("username").alias("username"), F.lit(True).alias("_lv"))
    tagged = roster_part.unionByName(account_part, allowMissingColumns=True).unionByName(
        leaver_part, allowMissingColumns=True
    )
    return tagged.groupBy("username").agg(
        F.max_by("_rv", "_ro").alias("_r"),
        F.max("_av").alias("_a"),
        F.max("_lv").alias("_leaver"),
    )


def change_set_from_groups(groups: DataFrame) -> DataFrame:
    """Tagged 'new', 'changed' and 'disabled' rows from ``compare_by_username`` groups."""
    has_r, has_a = F.col("_r").isNotNull(), F.col("_a").isNotNull()
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | (F.col(f"_r.{c}") != F.col(f"_a.old_{c}"))
    roster_values = [F.col(f"_r.{c}").alias(c) for c in ("full_name", "job", "department", "unit",
                                                          "registration_number")]
    none = [F.lit(None).cast("string").alias(c) for c in ("full_name", "job", "department", "unit",
                                                           "registration_number")]

    def entry(action: str, id_col, values, active, unit_col):
        return F.struct(F.lit(action).alias("action"), id_col.alias("id"), *values, active.alias("is_active"),
                        unit_col.alias("stored_unit"))

    actions = F.array(
        F.when(
            has_r & ~has_a,
            entry("new", F.lit(None).cast("long"), roster_values, F.lit(True), F.lit(None).cast("string")),
        ),
        F.when(has_r & has_a & differs, entry("changed", F.col("_a.id"), roster_values, F.col("_a.is_active"),
                                             F.col("_a.unit"))),
        F.when(has_a & F.coalesce(F.col("_a.is_active"), F.lit(False)) & F.coalesce(F.col("_leaver"), F.lit(False)),
               entry("disabled", F.col("_a.id"), none, F.lit(False), F.col("_a.unit"))),
    )
    out = groups.select("username", F.explode(F.array_compact(actions)).alias("_c"))
    return out.select(
        F.col("_c.action").alias("action"), "username", F.col("_c.id").alias("id"),
        *[F.col(f"_c.{c}").alias(c) for c in ("full_name", "job", "department", "unit", "registration_number")],
        F.col("_c.is_active").alias("is_active"), F.col("_c.stored_unit").alias("_stored_unit"),
    )


def drift_from_changes(changes: DataFrame) -> DataFrame:
    """Per unit, new and changed accounts under the roster's unit, disabled under the stored one."""
    unit = F.when(F.col("action") == "disabled", F.col("_stored_unit")).otherwise(F.col("unit"))
    return changes.groupBy(unit.alias("unit")).agg(
        F.count_if(F.col("action") == "new").alias("new"),
        F.count_if(F.col("action") == "changed").alias("changed"),
        F.count_if(F.col("action") == "disabled").alias("disabled"),
    )


def second_accounts(new: DataFrame, users: DataFrame) -> DataFrame:
    """New accounts for people who have one whose username or tax id, once cleaned, is the new username.

    ``new`` holds the rows the sync will insert. Returns ``username, person_id``, the sorted
    ``existing_ids`` and whether any of these accounts is active.
    """
    keys = F.array_distinct(F.array(clean_tax_id("username"), clean_tax_id("cpf_cnpj")))
    held = users.select(F.explode(keys).alias("username"), "id", "is_active")
    matches = new.select("username", "person_id").join(held, "username")
    return matches.groupBy("username", "person_id").agg(
        F.sort_array(F.collect_set("id")).alias("existing_ids"),
        F.max(F.coalesce("is_active", F.lit(False))).alias("any_active"),
    )


def username_repairs(second: DataFrame, users: DataFrame, roster: DataFrame) -> DataFrame:
    """``username``, ``user_id`` and ``outcome`` for each row of ``second_accounts``.

    An account can be ``renamed`` if it is the only one of its person, active, wanted by no other new username, and does not
    bear a name that the roster knows; two new usernames that differ only in case or accents are left for ``review``
    too, as are all others.
    """
    named = second.select("username", F.size("existing_ids").alias("_accounts"), F.explode("existing_ids").alias("id"))
    wanted = named.groupBy("id").agg(F.count(F.lit(1)).alias("_wanted_by"))
    alike = second.groupBy(directory_key("username").alias("_key")).agg(F.count(F.lit(1)).alias("_alike"))
    known = roster.select(directory_key("username").alias("_known")).distinct()
    accounts = users.where(F.col("is_active")).select("id", F.col("username").alias("_present"))
    fit = named.where(F.col("_accounts") == 1).join(wanted.where(F.col("_wanted_by") == 1), "id").join(accounts, "id")
    fit = fit.join(alike.where(F.col("_alike") == 1), directory_key("username") == F.col("_key"), "left_semi")
    fit = fit.join(known, directory_key("_present") == F.col("_known"), "left_anti")
    return second.select("username").join(fit.select("username", F.col("id").alias("user_id")), "username", "left").withColumn(
        "outcome", F.when(F.col("user_id").isNotNull(), F.lit("renamed")).otherwise(F.lit("review"))
    )


def locked_out_staff(users: DataFrame, roster: DataFrame, leaver_names: DataFrame) -> DataFrame:
    """Inactive accounts of people on the roster, and whether a leaver has the same username."""
    inactive = users.where(~F.coalesce("is_active", F.lit(False))).select("id", "username", "updated_at")
    leavers = leaver_names.select("username", F.lit(True).alias("also_leaver"))
    found = inactive.join(roster.select("username", "person_id", "unit"), "username").join(leavers, "username", "left")
    return found.select(
        "id", "username", "updated_at", "person_id", "unit", F.coalesce("also_leaver", F.lit(False)).alias("also_leaver")
    )


AUDITED = [
    "full_name", "first_name", "last_name", "is_active", "unit", "job", "branche", "cpf_cnpj", "registration_number",
]


def value_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per account and field that differs between two states of the directory; NULL equals ''."""
    text = lambda c: F.nullif(F.col(c).cast("string"), F.lit(""))
    state = lambda users, side: users.select("id", F.struct("username", *[text(c).alias(c) for c in AUDITED]).alias(side))
    pairs = state(after, "_new").join(state(before, "_old"), "id", "left")
    values = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"_old.{c}").alias("old_value"), F.col(f"_new.{c}").alias("new_value")) for c in AUDITED
    ])
    fields = pairs.select(
        F.coalesce("_old.username", "_new.username").alias("username"),
        F.when(F.col("_old").isNull(), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("operation"),
        F.inline(values),
    )
    differs = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return fields.where(differs).select("username", "field", "operation", "old_value", "new_value")
