"""Account creations, patches, deletions and password resets applied in request order.

E-mails, tax ids and usernames change hands during a log: an account can be created with the address that another one gave up
an hour before. Slices of the log are replayed side by side (see ``slices``). A slice's task gets the accounts its requests
name, and for every value they claim the account that holds it when the slice begins; which account that is follows from
the versions that earlier slices leave. Values compare ignoring case, accents and trailing spaces.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgate.functions.ids import ordered_ids
from staffgate.functions.text import directory_key
from staffgate.functions.timestamps import micros
from staffgate.functions.tokens import truncate_to_second
from staffgate.operators import directory as D
from staffgate.operators.requests import field, present, present_non_null
from staffgate.operators.slices import sliced, until_stable
from staffgate.runtime import materialize

# Values that accounts hold; each is a column of an account's state.
CLAIMS = ["email", "cpf_cnpj", "username"]
STATE = ["account", "active", *CLAIMS]
RESULT = "slice int, seq long, outcome string, account long, active boolean, email long, cpf_cnpj long, username long"


class Accounts:
    """The accounts a slice deals with, and who holds which value. Values are numbers; None is NULL or of no interest."""

    def __init__(self, rows: pd.DataFrame):
        self.rows: dict[int, dict] = {}
        self.holders: dict[tuple[str, int], set[int]] = defaultdict(set)
        self.changed: set[int] = set()
        for row in rows.to_dict("records"):
            self.put(int(row["account"]), {name: None if pd.isna(row[name]) else int(row[name]) for name in CLAIMS} | {"active": row["active"] is True})
        self.changed.clear()

    def put(self, account: int, row: dict) -> None:
        """Store an account. Inactive ones keep nothing but their username."""
        for name in CLAIMS:
            if account in self.rows:
                self.holders[name, self.rows[account][name]].discard(account)
            if row["active"] or name == "username":
                self.holders[name, row[name]].add(account)
        self.rows[account] = row
        self.changed.add(account)

    def is_active(self, account: int | None) -> bool:
        return account in self.rows and self.rows[account]["active"]

    def taken(self, name: str, value: int | None, own: int | None = None) -> bool:
        return value is not None and bool(self.holders[name, value] - {own})

    def create(self, r: dict) -> tuple[str, int | None]:
        if r["invalid"]:
            return "invalid", None
        for name, refusal in (("cpf_cnpj", "cpf_taken"), ("email", "email_taken")):
            if self.taken(name, r[name]):
                return refusal, None
        if r["no_credential"]:
            return "no_credential", None
        if self.taken("username", r["username"]):
            return "username_taken", None
        self.put(r["new_id"], {name: r[name] for name in CLAIMS} | {"active": r["starts_active"]})
        return "created", r["new_id"]

    def patch(self, r: dict) -> tuple[str, int | None]:
        account = r["target"]
        if not self.is_active(account):
            return "not_found", account
        row = self.rows[account]
        for name, refusal in (("cpf_cnpj", "cpf_taken"), ("email", "email_taken")):
            if r[f"sets_{name}"] and r[name] != row[name] and self.taken(name, r[name], account):
                return refusal, account
        self.put(account, row | {name: r[name] for name in CLAIMS if r[f"sets_{name}"]})
        return "applied", account

    def delete(self, r: dict) -> tuple[str, int | None]:
        if not self.is_active(r["target"]):
            return "not_found", r["target"]
        self.put(r["target"], self.rows[r["target"]] | {"active": False})
        return "deleted", r["target"]

    def reset(self, r: dict) -> tuple[str, int | None]:
        if r["names_id"]:
            account = r["target"] if self.is_active(r["target"]) else None
        else:
            account = min(self.holders["email", r["email"]], default=None) if r["email"] is not None else None
        return ("not_found" if account is None else "applied"), account


def _replay(requests: pd.DataFrame, accounts: pd.DataFrame) -> pd.DataFrame:
    """Outcomes of one slice's requests, then the accounts it changed as they are at its end."""
    state, outcomes = Accounts(accounts), []
    rules = {"user_create": state.create, "user_patch": state.patch, "user_delete": state.delete, "password_reset": state.reset}
    ordered = requests.sort_values(["at_us", "seq"])
    numbers = ["target", "new_id", *CLAIMS]
    for r in ordered.to_dict("records"):
        r |= {name: None if pd.isna(r[name]) else int(r[name]) for name in numbers}
        outcome, account = rules[r["kind"]](r)
        outcomes.append({"seq": r["seq"], "outcome": outcome, "account": account})
    versions = [{"account": account} | state.rows[account] for account in sorted(state.changed)]
    columns = ["slice", "seq", "outcome", *STATE]
    found = pd.DataFrame(outcomes + versions, columns=columns).assign(slice=requests["slice"].iloc[0] if len(requests) else None)
    return found.astype({name: "Int64" for name in ("seq", "account", *CLAIMS)} | {"active": "boolean"})


def _parsed(requests: DataFrame, users: DataFrame) -> DataFrame:
    """What each request asks for, with its values as texts."""
    v, kind = F.col("_v"), F.col("kind")
    rows = D.with_body(requests.select("seq", "at", "kind", "body")).select(
        "seq", "at", micros(F.col("at")).alias("at_us"), "kind", D.body_id(v).alias("target"), present_non_null(v, "id").alias("names_id"),
        ((kind == "user_create") & (F.size(D.record_errors(v)) > 0)).alias("invalid"),
        (F.coalesce(field(v, "hashed_password"), F.lit("")) == "").alias("no_credential"),
        F.coalesce(field(v, "is_active", "boolean"), F.lit(True)).alias("starts_active"),
        *[present(v, name).alias(f"sets_{name}") for name in CLAIMS], *[field(v, name).alias(name) for name in CLAIMS],
    )
    rows = materialize(rows, "admin-requests")
    creates = ordered_ids(rows.where("kind = 'user_create'").select("seq", "at_us"), F.expr("at_us div 60000000"), ["at_us", "seq"], users.select("id"))
    return rows.join(creates.select("seq", F.col("id").alias("new_id")), "seq", "left")


def _held(rows: DataFrame, *keep: str | Column) -> DataFrame:
    """One row for every value in the ``CLAIMS`` columns of ``rows``."""
    values = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in CLAIMS])
    return rows.select(*keep, F.inline(values)).where(F.col("value").isNotNull())


def _numbered(rows: DataFrame, key: str, numbers: DataFrame) -> DataFrame:
    """``key`` and the numbers of the values in the ``CLAIMS`` columns, for rows that hold any numbered value."""
    held = _held(rows, key).withColumn("value", directory_key("value")).join(numbers, ["name", "value"])
    return held.groupBy(key).agg(*[F.max(F.when(F.col("name") == name, F.col("number"))).alias(name) for name in CLAIMS])


def settle(requests: DataFrame, users: DataFrame) -> DataFrame:
    """``seq``, ``at``, ``at_us``, ``kind``, ``account`` and ``outcome`` of each request (``seq``, ``at``, ``kind``, ``body``)."""
    parsed = _parsed(requests, users)
    # A value is known by the first request that claims it; values nobody claims can't clash.
    numbers = materialize(_held(parsed, "seq").groupBy("name", directory_key("value").alias("value")).agg(F.min("seq").alias("number")), "admin-values")
    rows = sliced(parsed.drop(*CLAIMS).join(_numbered(parsed, "seq", numbers), "seq", "left"), ["at_us", "seq"], "admin-slices")
    named = rows.where("target is not null").select("slice", F.col("target").alias("account")).distinct()
    claimed = _held(rows, "slice").distinct()
    held = _numbered(users, "id", numbers)
    accounts = users.select("id", F.coalesce("is_active", F.lit(False)).alias("active")).join(held.withColumn("_holds", F.lit(True)), "id", "left")
    accounts = accounts.join(named.select(F.col("account").alias("id"), F.lit(True).alias("_named")).distinct(), "id", "left")
    given = materialize(accounts.where("_holds or _named").select(F.lit(-1).alias("slice"), F.col("id").alias("account"), "active", *CLAIMS), "admin-accounts")

    def step(before: DataFrame) -> DataFrame:
        until = F.lead("slice").over(Window.partitionBy("account").orderBy("slice")).alias("until")
        versions = given.unionByName(before.where("seq is null").select("slice", *STATE)).select(F.col("slice").alias("since"), until, *STATE)
        current = (F.col("since") < F.col("slice")) & (F.col("until").isNull() | (F.col("slice") <= F.col("until")))
        by_id = named.join(versions, "account").where(current).select("slice", *STATE)
        # Of the accounts that hold a value and aren't named, one is enough: no request of the slice changes it.
        holders = _held(versions, "since", "until", F.struct(*STATE).alias("state"), "account").where("state.active or name = 'username'")
        others = claimed.join(holders, ["name", "value"]).where(current).join(named, ["slice", "account"], "left_anti")
        others = others.groupBy("slice", "name", "value").agg(F.min_by("state", "account").alias("state")).select("slice", "state.*")
        state = by_id.unionByName(others).distinct().withColumnRenamed("slice", "of_slice")
        return rows.groupBy("slice").cogroup(state.groupBy("of_slice")).applyInPandas(_replay, RESULT)

    nothing = given.where(F.lit(False)).withColumns({"seq": F.lit(None).cast("long"), "outcome": F.lit(None).cast("string")})
    settled = until_stable(step, nothing, ["slice", "seq", "outcome", *STATE], "admin-outcomes")
    outcomes = settled.where("seq is not null").select("seq", "account", "outcome")
    return rows.select("seq", "at", "at_us", "kind").join(outcomes, "seq")


def apply_batch(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes (``seq``, ``kind``, ``user_id``, ``outcome``) of a log of admin requests, and the directory that it leaves.

    Creations can be ``invalid``, ``cpf_taken``, ``email_taken``, ``no_credential``, ``username_taken`` or ``created``; patches
    ``not_found``, ``cpf_taken``, ``email_taken`` or ``applied``; deletions ``not_found`` or ``deleted``; resets ``not_found`` or ``applied``.
    An account's ``updated_at`` is the time of its last patch or deletion, if these changed a value.
    """
    outcomes = materialize(settle(requests, users), "admin-settled")
    done = outcomes.where(F.col("outcome").isin("created", "applied", "deleted")).select("seq", "at_us", "account", truncate_to_second(F.col("at")).alias("_time"))
    accepted = lambda kind: requests.where(F.col("kind") == kind).select("seq", "body").join(done, "seq")
    created = D.parse_account_request(accepted("user_create").select("seq", "body")).join(done, "seq").withColumns(
        {"id": F.col("account"), "is_active": F.coalesce("is_active", F.lit(True)), "created_at": F.col("_time"), "updated_at": F.col("_time")}
    )
    base = users.select(*D.USER_COLUMNS).unionByName(created.select(*D.USER_COLUMNS))
    moment = F.struct("at_us", "seq")
    patches = D.parse_patches(accepted("user_patch").select("seq", "body")).join(done, "seq").withColumn("_order", moment)
    deleted = accepted("user_delete").groupBy(F.col("account").alias("id")).agg(F.min("_time").alias("_deleted"))
    hashes = D.with_body(accepted("password_reset")).groupBy(F.col("account").alias("id")).agg(F.max_by(field(F.col("_v"), "hashed_password"), moment).alias("_hash"))
    times = patches.groupBy(F.col("account").alias("id")).agg(F.max("_time").alias("_patched"))
    changed = D.merge_patches(base.join(times, "id", "left"), patches.withColumn("pid", F.col("account")), "_order", F.col("_patched"))
    after = changed.join(deleted, "id", "left").join(hashes, "id", "left").withColumns({
        "is_active": F.when(F.col("_deleted").isNotNull(), False).otherwise(F.col("is_active")),
        "updated_at": F.coalesce("_deleted", "updated_at"), "hashed_password": F.coalesce("_hash", "hashed_password"),
    })
    return outcomes.select("seq", "kind", F.col("account").alias("user_id"), "outcome"), after.select(*D.USER_COLUMNS)
