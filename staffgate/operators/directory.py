"""Directory maintenance on whole tables: lookups, checks, imports, patches, deletes.

Requests are judged against the directory snapshot as given. Keyed lookups
group the active accounts once by a collated key (case-, accent- and
trailing-space-insensitive) and join the requests to that small per-key
table, so each lookup is one aggregation plus one equi-join.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.functions.timestamps import ntz
from staffgate.functions.folding import fold
from staffgate.functions.ids import assign_ids
from staffgate.functions.text import directory_key
from staffgate.functions.tokens import is_object, is_type
from staffgate.operators.marks import likely_in
from staffgate.operators.requests import INTEGER_TYPES, field, field_variant, present, present_non_null
from staffgate.operators.slices import sliced, until_stable
from staffgate.runtime import materialize
from staffgate.sources.schemas import DIR_USERS

# Longest allowed text per account field; fields not listed allow 255 characters.
LENGTH_LIMITS = {
    "username": 100,
    "cpf_cnpj": 20,
    "registration_number": 50,
    "hashed_password": 500,
    "profile_picture_url": 1000,
}
DEFAULT_LENGTH = 255
REQUIRED = ("username", "email", "cpf_cnpj")
STRING_FIELDS = [
    f.name for f in DIR_USERS.fields if f.dataType.typeName() == "string"
]
PATCHABLE = [c for c in STRING_FIELDS if c != "hashed_password"] + ["manager"]
USER_COLUMNS = [f.name for f in DIR_USERS.fields]


def active(users: DataFrame) -> DataFrame:
    return users.where(F.col("is_active") == F.lit(True))


def active_by_id(users: DataFrame) -> DataFrame:
    return active(users).select(F.col("id").alias("_active_id"))


def first_active_by(users: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per collated value of ``key``, the lowest-id active account: ``_key``, ``a_id``, ``a_<col>``,
    and ``a_count`` (how many active accounts hold the value)."""
    rows = active(users).where(F.col(key).isNotNull())
    grouped = rows.groupBy(directory_key(key).alias("_key")).agg(
        F.min_by(F.struct("id", *columns), F.col("id")).alias("_a"), F.count(F.lit(1)).alias("a_count")
    )
    return grouped.select(
        "_key", F.col("_a.id").alias("a_id"), *[F.col(f"_a.{c}").alias(f"a_{c}") for c in columns], "a_count"
    )


def join_first_active(df: DataFrame, value: Column, users: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Attach the lowest-id active account whose ``key`` equals ``value`` ignoring case, accents and
    trailing spaces."""
    accounts = first_active_by(users, key, columns)
    return df.join(accounts, directory_key(value) == accounts["_key"], "left").drop("_key")


def active_users(users: DataFrame) -> DataFrame:
    """Active accounts without their password hashes."""
    return active(users).drop("hashed_password")


def accounts_without_credentials(users: DataFrame, not_set: str = "NOT_SET") -> DataFrame:
    return active(users).where(F.col("hashed_password") == not_set).select(
        "id", "username", F.col("ms_oid").isNotNull().alias("has_sso"), "created_at"
    )


def shared_emails(users: DataFrame) -> DataFrame:
    """E-mail addresses held by several active accounts, compared ignoring case, accents and trailing spaces."""
    rows = active(users).where(F.col("email").isNotNull())
    groups = rows.groupBy(directory_key("email").alias("_key")).agg(
        F.min("email").alias("email"), F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("_n")
    )
    return groups.where(F.col("_n") >= 2).select("email", "ids", F.col("ids")[0].alias("lowest_id"))


def unique_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` held by two or more rows, NULLs exempt."""
    groups = df.where(F.col(column).isNotNull()).groupBy(directory_key(column).alias("_key")).agg(
        F.min(column).alias("value"), F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("_n")
    )
    return groups.where(F.col("_n") >= 2).select(F.lit(f"{table}.{column}").alias("rule"), "value", "ids")


def orphan_tokens(tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Ledger rows whose user does not exist, grouped per user id."""
    orphans = tokens.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return orphans.groupBy("user_id").agg(F.array_sort(F.collect_list("id")).alias("ids")).select(
        F.lit("auth_tokens.user_id").alias("rule"), F.col("user_id").cast("string").alias("value"), "ids"
    )


def key_violations(users: DataFrame, departments: DataFrame, positions: DataFrame, tokens: DataFrame) -> DataFrame:
    """Everything the directory's unique and foreign keys would refuse."""
    parts = [
        unique_violations(users, "dir_users", "username"),
        unique_violations(users, "dir_users", "ms_oid"),
        unique_violations(departments, "dir_departments", "erp_id"),
        unique_violations(departments, "dir_departments", "name"),
        unique_violations(positions, "dir_positions", "erp_id"),
        unique_violations(positions, "dir_positions", "name"),
        orphan_tokens(tokens, users),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_by(keys: DataFrame, key_col: str, users: DataFrame, user_key: str) -> DataFrame:
    """Each key with ``found`` and the lowest-id active account holding it (``id``, ``username``)."""
    j = join_first_active(keys, F.col(key_col), users, user_key, ["username"])
    return j.select(
        key_col,
        F.col("a_id").isNotNull().alias("found"),
        F.col("a_id").alias("id"),
        F.col("a_username").alias("username"),
    )


def admin_flags(tax_ids: DataFrame, users: DataFrame) -> DataFrame:
    """True only when the lowest-id active account with the tax id has ``manager = 1``."""
    j = join_first_active(tax_ids, F.col("tax_id"), users, "cpf_cnpj", ["manager"])
    return j.select("tax_id", F.coalesce(F.col("a_manager") == 1, F.lit(False)).alias("is_admin"))


def _limit(name: str) -> int:
    return LENGTH_LIMITS.get(name, DEFAULT_LENGTH)


def record_errors(v: Column) -> Column:
    """Sorted error codes of an account-creation body (a VARIANT)."""
    checks = []
    for name in REQUIRED:
        checks.append(F.when(~present_non_null(v, name), F.lit(f"missing:{name}")))
    for name in STRING_FIELDS:
        val = field_variant(v, name)
        given = present_non_null(v, name)
        checks.append(F.when(given & ~is_type(val, "STRING"), F.lit(f"bad_type:{name}")))
        checks.append(
            F.when(
                given & is_type(val, "STRING") & (F.length(field(v, name)) > _limit(name)), F.lit(f"too_long:{name}")
            )
        )
    checks.append(
        F.when(present_non_null(v, "manager") & ~is_type(field_variant(v, "manager"), *INTEGER_TYPES),
               F.lit("bad_type:manager"))
    )
    checks.append(
        F.when(present_non_null(v, "is_active") & ~is_type(field_variant(v, "is_active"), "BOOLEAN"),
               F.lit("bad_type:is_active"))
    )
    listed = F.array_sort(F.array_compact(F.array(*checks)))
    return F.when(~is_object(v), F.array(F.lit("invalid_json"))).otherwise(listed)


def with_body(requests: DataFrame) -> DataFrame:
    """Requests with their JSON body parsed once into the VARIANT column ``_v``."""
    return requests.withColumn("_v", F.try_parse_json(F.col("body")))


def validate_records(requests: DataFrame) -> DataFrame:
    """``seq``, sorted ``errors`` and ``valid`` for each creation request."""
    v = F.col("_v")
    checked = with_body(requests).select("seq", record_errors(v).alias("errors"))
    return checked.withColumn("valid", F.size("errors") == 0)


def first_claims_win(candidates: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Decide ``candidates`` in ``seq`` order: a request that claims a key value already held by an
    earlier accepted request is refused with that key's reason.

    ``keys`` lists ``(column, reason)`` in priority order; values compare ignoring case, accents
    and trailing spaces, and NULLs claim nothing. Only requests that share a value with another one
    are looked at in order, slice by slice. Returns ``seq`` and ``clash`` (NULL = accepted).
    """
    claim = F.array(*[F.struct(F.lit(i).alias("key"), directory_key(col).alias("value")) for i, (col, _) in enumerate(keys)])
    claims = candidates.select("seq", F.inline(claim)).where(F.col("value").isNotNull())
    # A shared value is known by the first request that claims it.
    shared = claims.groupBy("key", "value").agg(F.min("seq").alias("value_id"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    contested = claims.join(shared, ["key", "value"]).groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("key", "value_id"))).alias("claims"))
    contested = sliced(contested, ["seq"], "contested")

    def decide(requests: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        taken, clashes = set(zip(held["key"], held["value_id"], strict=True)), []
        requests = requests.sort_values("seq")
        for claimed in requests["claims"]:
            clash = next((c["key"] for c in claimed if (c["key"], c["value_id"]) in taken), None)
            clashes.append(None if clash is None else keys[clash][1])
            if clash is None:
                taken.update((c["key"], c["value_id"]) for c in claimed)
        return requests[["slice", "seq"]].assign(clash=clashes)

    wanted = contested.select("slice", "seq", F.inline("claims"))

    def step(before: DataFrame) -> DataFrame:
        accepted = wanted.join(before.where(F.col("clash").isNull()).select("seq"), "seq", "left_semi")
        first = accepted.groupBy("key", "value_id").agg(F.min("slice").alias("_since"))
        held = wanted.select("slice", "key", "value_id").distinct().join(first, ["key", "value_id"]).where(F.col("_since") < F.col("slice"))
        held = held.select(F.col("slice").alias("of_slice"), "key", "value_id")
        groups = contested.groupBy("slice").cogroup(held.groupBy("of_slice"))
        return groups.applyInPandas(decide, "slice int, seq long, clash string")

    nothing = contested.select("seq", F.lit("").alias("clash"))
    decided = until_stable(step, nothing, ["seq", "clash"], "decided").select("seq", "clash")
    free = candidates.select("seq").distinct().join(decided, "seq", "left_anti")
    return free.select("seq", F.lit(None).cast("string").alias("clash")).unionByName(decided)


def parse_account_request(requests: DataFrame) -> DataFrame:
    """Account fields of creation request bodies, with their ``_errors``."""
    v = F.col("_v")
    return with_body(requests).select(
        "seq",
        record_errors(v).alias("_errors"),
        *[field(v, c).alias(c) for c in STRING_FIELDS],
        field(v, "manager", "int").alias("manager"),
        field(v, "is_active", "boolean").alias("is_active"),
    )


def import_outcomes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """First failing check of each creation request against the directory as given:
    invalid, cpf_taken, email_taken, no_credential, username_taken, else NULL.

    The parsed requests are written to the work folder first: planning the key joins on
    top of the JSON extraction would otherwise be costly."""
    rows = materialize(parse_account_request(requests), "account-requests")
    rows = join_first_active(rows, F.col("cpf_cnpj"), users, "cpf_cnpj", []).select(
        *rows.columns, F.col("a_id").alias("_cpf_holder")
    )
    rows = join_first_active(rows, F.col("email"), users, "email", []).select(
        *rows.columns, "_cpf_holder", F.col("a_id").alias("_email_holder")
    )
    taken = users.select(directory_key("username").alias("_uk")).distinct().withColumn("_u_taken", F.lit(True))
    rows = rows.join(taken, directory_key(F.col("username")) == F.col("_uk"), "left").drop("_uk")
    first = (
        F.when(F.size("_errors") > 0, F.lit("invalid"))
        .when(F.col("_cpf_holder").isNotNull(), F.lit("cpf_taken"))
        .when(F.col("_email_holder").isNotNull(), F.lit("email_taken"))
        .when(F.coalesce(F.col("hashed_password"), F.lit("")) == "", F.lit("no_credential"))
        .when(F.col("_u_taken").isNotNull(), F.lit("username_taken"))
    )
    return rows.withColumn("outcome", first).drop("_errors", "_cpf_holder", "_email_holder", "_u_taken")


def import_users(requests: DataFrame, users: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Outcomes (``seq, username, outcome, id``) and the next directory with the created accounts."""
    judged = import_outcomes(requests, users)
    passing = judged.where(F.col("outcome").isNull())
    clashes = first_claims_win(
        passing.select("seq", "cpf_cnpj", "email", "username"),
        [("cpf_cnpj", "cpf_taken"), ("email", "email_taken"), ("username", "username_taken")],
    )
    decided = (
        judged.join(clashes.withColumnRenamed("clash", "_clash"), "seq", "left")
        .withColumn("outcome", F.coalesce("outcome", "_clash", F.lit("created")))
        .drop("_clash")
    )
    created = assign_ids(decided.where(F.col("outcome") == "created"), ["seq"], users.select("id"))
    ts = ntz(as_of)
    defaults = {
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        "created_at": ts.alias("created_at"),
        "updated_at": ts.alias("updated_at"),
    }
    new_rows = created.select(*[defaults.get(c, F.col(c)) for c in USER_COLUMNS])
    outcomes = decided.join(created.select("seq", "id"), "seq", "left").select("seq", "username", "outcome", "id")
    return outcomes, users.unionByName(new_rows)


def body_id(v: Column) -> Column:
    """The body's integer ``id``, NULL when absent or not an integer."""
    return F.when(is_type(field_variant(v, "id"), *INTEGER_TYPES), field(v, "id", "long"))


def _held_by_other(patches: DataFrame, users: DataFrame, col: str, own: str, flag: str) -> DataFrame:
    """Patch seqs setting ``col`` to a non-NULL value, different from the account's own, that
    another active account holds."""
    holders = active(users).where(F.col(col).isNotNull()).select(
        F.col("id").alias("_hid"), directory_key(col).alias("_hk")
    )
    new = F.col(f"_new_{col}")
    wanted = patches.where(
        F.col(f"_set_{col}") & new.isNotNull() & F.col("_exists").isNotNull()
        & ~F.coalesce(directory_key(new) == directory_key(F.col(own)), F.lit(False))
    )
    hits = wanted.join(holders, directory_key(new) == F.col("_hk")).where(F.col("_hid") != F.col("pid"))
    return hits.select("seq").distinct().withColumn(flag, F.lit(True))


def parse_patches(requests: DataFrame) -> DataFrame:
    """Account id (``pid``) of each patch, and per field whether it is set (``_set_*``) and its new value (``_new_*``)."""
    v = F.col("_v")
    return with_body(requests).select(
        "seq",
        body_id(v).alias("pid"),
        *[present(v, c).alias(f"_set_{c}") for c in PATCHABLE],
        *[field(v, c, "int" if c == "manager" else "string").alias(f"_new_{c}") for c in PATCHABLE],
    )


def merge_patches(users: DataFrame, patches: DataFrame, order: str, time: Column) -> DataFrame:
    """``users`` after ``patches``; per field the patch with the highest ``order`` counts.

    ``updated_at`` becomes ``time`` where a value really changes.
    """
    merged = patches.groupBy(F.col("pid").alias("id")).agg(
        *[F.max(F.when(F.col(f"_set_{c}"), F.col(order))).alias(f"_s_{c}") for c in PATCHABLE],
        *[F.max_by(F.col(f"_new_{c}"), F.when(F.col(f"_set_{c}"), F.col(order))).alias(f"_v_{c}") for c in PATCHABLE],
    )
    out = users.join(merged, "id", "left")
    changed = F.lit(False)
    for c in PATCHABLE:
        changed = changed | (F.col(f"_s_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_v_{c}")))
    out = out.withColumn("_changed", changed).withColumns(
        {c: F.when(F.col(f"_s_{c}").isNotNull(), F.col(f"_v_{c}")).otherwise(F.col(c)) for c in PATCHABLE}
    )
    out = out.withColumn("updated_at", F.when(F.col("_changed"), time).otherwise(F.col("updated_at")))
    return out.select(*USER_COLUMNS)


def patch_users(requests: DataFrame, users: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates; returns the next directory and the refused patches (``seq, id, reason``).

    A patch sets exactly the keys its body has (a JSON null sets NULL). Accepted patches
    of one account apply in ``seq`` order, so per field the highest ``seq`` wins, and
    ``updated_at`` moves only when a value really changes.
    """
    patches = parse_patches(requests)
    own = active(users).select(
        F.col("id").alias("pid"), F.col("email").alias("_own_email"), F.col("cpf_cnpj").alias("_own_cpf"),
        F.lit(True).alias("_exists"),
    )
    p = patches.join(own, "pid", "left")
    p = p.join(_held_by_other(p, users, "cpf_cnpj", "_own_cpf", "_cpf_taken"), "seq", "left").join(
        _held_by_other(p, users, "email", "_own_email", "_email_taken"), "seq", "left"
    )
    reason = (
        F.when(F.col("_exists").isNull(), F.lit("not_found"))
        .when(F.col("_cpf_taken").isNotNull(), F.lit("cpf_taken"))
        .when(F.col("_email_taken").isNotNull(), F.lit("email_taken"))
    )
    p = p.withColumn("reason", reason)
    refused = p.where(F.col("reason").isNotNull()).select("seq", F.col("pid").alias("id"), "reason")
    return merge_patches(users, p.where(F.col("reason").isNull()), "seq", ntz(as_of)), refused


def soft_delete(requests: DataFrame, users: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Outcomes (``seq, id, outcome``) of deletion requests and the next directory."""
    v = F.col("_v")
    req = with_body(requests).select("seq", body_id(v).alias("id"))
    found = active(users).select("id", F.lit(True).alias("_hit"))
    outcomes = req.join(found, "id", "left").select(
        "seq", "id", F.when(F.col("_hit"), F.lit("deleted")).otherwise(F.lit("not_found")).alias("outcome")
    )
    gone = outcomes.where(F.col("outcome") == "deleted").select("id").distinct().withColumn("_off", F.lit(True))
    ts = ntz(as_of)
    nxt = users.join(gone, "id", "left").withColumns(
        {
            "is_active": F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_active")),
            "updated_at": F.when(F.col("_off"), ts).otherwise(F.col("updated_at")),
        }
    )
    return outcomes, nxt.select(*USER_COLUMNS)


def password_resets(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes (``seq, user_id, outcome``) of credential resets and the next directory.

    The target is the active account with the body's id, or with no id the lowest-id active
    account holding the e-mail. Per target the highest ``seq`` is applied.
    """
    v = F.col("_v")
    req = with_body(requests).select(
        "seq", body_id(v).alias("_bid"), present_non_null(v, "id").alias("_has_id"),
        field(v, "email").alias("_email"), field(v, "hashed_password").alias("_hash"),
    )
    by_id = active(users).select(F.col("id").alias("_id_target"))
    req = req.join(by_id, F.col("_bid") == F.col("_id_target"), "left")
    req = join_first_active(req, F.col("_email"), users, "email", [])
    req = req.withColumn("user_id", F.when(F.col("_has_id"), F.col("_id_target")).otherwise(F.col("a_id")))
    latest = req.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("seq").alias("_last"))
    judged = req.join(latest, "user_id", "left").withColumn(
        "outcome",
        F.when(F.col("user_id").isNull(), F.lit("not_found"))
        .when(F.col("seq") == F.col("_last"), F.lit("applied"))
        .otherwise(F.lit("superseded")),
    )
    applied = judged.where(F.col("outcome") == "applied").select(
        F.col("user_id").alias("id"), F.col("_hash").alias("_new_hash"), F.lit(True).alias("_hit")
    )
    nxt = users.join(applied, "id", "left").withColumn(
        "hashed_password", F.when(F.col("_hit"), F.col("_new_hash")).otherwise(F.col("hashed_password"))
    )
    return judged.select("seq", "user_id", "outcome"), nxt.select(*USER_COLUMNS)


# Name search -----------------------------------------------------------------------

NAME_FIELDS = ("full_name", "first_name", "last_name")


def named_accounts(users: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every active account with ``_names``, its folded names, and ``_names_key``, their hash.

    A name that stands inside one of the names before it is left out, since it can't add a match.
    """
    names: list[Column] = []
    for name in (fold(F.col(c)) for c in NAME_FIELDS):
        inside = F.lit(False)
        for longer in names:
            inside = inside | F.coalesce(F.contains(longer, name), F.lit(False))
        names.append(F.when(~inside, name))
    rows = active(users).select(*columns, F.array_compact(F.array(*names)).alias("_names"))
    return rows.where(F.size("_names") > 0).withColumn("_names_key", F.xxhash64("_names"))


def folded_terms(terms: DataFrame) -> DataFrame:
    """Distinct ``term`` with ``_folded``, without empty ones."""
    return terms.select("term", fold(F.col("term")).alias("_folded")).where(F.length("_folded") > 0).distinct()


def name_pieces(accounts: DataFrame, folded: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``accounts`` (see ``named_accounts``) with each distinct piece of their ``_names``, ``_folded``, that may be a term.

    A name has hundreds of pieces as long as some term. Nearly all that are no term are dropped where they arise.
    """
    lengths = folded.agg(F.collect_set(F.length("_folded"))).scalar()

    def pieces(name: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(name) - F.col("_size") + 1)
        return F.transform(starts, lambda start: F.substr(name, start, F.col("_size")))

    sized = accounts.select(*columns, "_names", F.explode(lengths).alias("_size"))
    long_enough = F.filter("_names", lambda name: F.length(name) >= F.col("_size"))
    found = sized.select(*columns, F.explode(F.array_distinct(F.flatten(F.transform(long_enough, pieces)))).alias("_folded"))
    return likely_in(found, "_folded", folded)


def name_hits(terms: DataFrame, accounts: DataFrame) -> DataFrame:
    """``term``, folded as ``_folded``, with the ``_names_key`` of all ``accounts`` (see ``named_accounts``) whose names contain it.

    Every piece of a name that is as long as some term is looked up, and each distinct set of names only once, so
    the work grows with the names and the matches, not with terms times accounts. Keys of names can collide: callers
    confirm the matches with ``holds_term``. Empty terms match nothing.
    """
    folded = folded_terms(terms)
    found = name_pieces(accounts.select("_names_key", "_names").distinct(), folded, "_names_key")
    return folded.join(found, "_folded").select("term", "_folded", "_names_key").distinct()


def holds_term() -> Column:
    """Whether one of the account's ``_names`` contains the term."""
    return F.exists("_names", lambda name: F.contains(name, F.col("_folded")))


def name_matches(terms: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """``term``, ``id`` and ``columns`` of every active account whose full, first or last name contains the term,
    ignoring case and accents; the term is literal text and empty terms match nothing."""
    accounts = named_accounts(users, "id", *columns)
    return name_hits(terms, accounts).join(accounts, "_names_key").where(holds_term()).select("term", "id", *columns)


def name_counts(terms: DataFrame, users: DataFrame) -> DataFrame:
    """How many accounts ``name_matches`` finds for each matching term (``accounts``), and their lowest ``id``.

    Accounts with the same names are counted first, then those with the same piece of a name, so no pair of a term
    and an account is formed.
    """
    folded = folded_terms(terms)
    alike = named_accounts(users, "id").distinct().groupBy("_names").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("accounts"))
    found = name_pieces(alike, folded, "id", "accounts").groupBy("_folded").agg(F.min("id").alias("id"), F.sum("accounts").alias("accounts"))
    return folded.join(found, "_folded").select("term", "id", "accounts")


def search_term(name: Column, preferred: Column | None = None, email: Column | None = None) -> Column:
    """Search term of an identity: the display name up to its first '|', trimmed; if that is
    empty, the preferred username; if that is empty too, the e-mail's local part."""
    term = F.regexp_replace(F.substring_index(name, "|", 1), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    term = F.when(F.length(term) > 0, term)
    if preferred is not None:
        term = F.coalesce(term, F.when(F.length(preferred) > 0, preferred))
    if email is not None:
        local = F.substring_index(email, "@", 1)
        term = F.coalesce(term, F.when(F.length(local) > 0, local))
    return term


def lookup_accounts(keys: DataFrame, users: DataFrame, with_hash: bool = False) -> DataFrame:
    """The active account behind each key of ``keys`` (``by``: id or ms_oid, and ``key``), the lowest id if several.

    Password hashes are read only if ``with_hash`` is set.
    """
    columns = ["id", "username", *(["hashed_password"] if with_hash else [])]
    held = F.array(
        F.struct(F.lit("id").alias("by"), F.col("id").cast("string").alias("key")),
        F.struct(F.lit("ms_oid").alias("by"), F.col("ms_oid").alias("key")),
    )
    accounts = active(users).select(F.inline(held), F.struct(*columns).alias("_account")).where(F.col("key").isNotNull())
    first = accounts.groupBy("by", "key").agg(F.min_by("_account", "_account.id").alias("_account"))
    return keys.join(first, ["by", "key"], "left").select(
        "by", "key", F.col("_account").isNotNull().alias("found"), F.col("_account.id").alias("user_id"),
        *[f"_account.{c}" for c in columns[1:]],
    )
