"""Single sign-on identities: parse verified claims, match them to accounts, link or create.

Matching is a cascade of equi-joins: object id, then e-mail (ignoring case,
accents and trailing spaces), then the name search, each applied only to the
identities the earlier steps left unmatched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.functions.timestamps import ntz
from staffgate.functions import credentials
from staffgate.functions.ids import assign_ids
from staffgate.functions.text import directory_key
from staffgate.functions.tokens import is_object, is_type
from staffgate.operators.directory import USER_COLUMNS, active, name_counts, search_term
from staffgate.operators.requests import field, field_variant
from staffgate.runtime import materialize

IDENTITY_COLUMNS = [
    "seq", "oid", "email", "name", "given_name", "family_name", "preferred_username", "tenant_id", "roles", "reason",
]


def _non_empty_string(v: Column, name: str) -> Column:
    return F.when(is_type(field_variant(v, name), "STRING") & (F.length(field(v, name)) > 0), field(v, name))


def claims_to_identities(requests: DataFrame) -> DataFrame:
    """Identity of each claim document; ``reason`` is malformed, no_id, no_email, or NULL."""
    v = F.col("_v")
    ok = is_object(v)
    oid = F.coalesce(_non_empty_string(v, "oid"), _non_empty_string(v, "sub"))
    email = F.coalesce(
        _non_empty_string(v, "email"), _non_empty_string(v, "preferred_username"), _non_empty_string(v, "upn")
    )
    reason = (
        F.when(~ok, F.lit("malformed"))
        .when(oid.isNull(), F.lit("no_id"))
        .when(email.isNull(), F.lit("no_email"))
    )
    roles = F.coalesce(F.try_variant_get(v, "$.roles", "array<string>"), F.array().cast("array<string>"))
    return requests.withColumn("_v", F.try_parse_json(F.col("body"))).select(
        "seq",
        F.when(ok, oid).alias("oid"),
        F.when(ok, email).alias("email"),
        *[F.when(ok, field(v, c)).alias(c) for c in ("name", "given_name", "family_name", "preferred_username")],
        F.when(ok, field(v, "tid")).alias("tenant_id"),
        roles.alias("roles"),
        reason.alias("reason"),
    )


def resolve_identities(identities: DataFrame, users: DataFrame) -> DataFrame:
    """Match accepted identities to active accounts: ``seq, user_id, matched_by, candidates``.

    ``matched_by`` is oid, email, name or none; ``user_id`` is the lowest matching id at the
    deciding step and ``candidates`` how many accounts matched there.
    """
    ids = identities.where(F.col("reason").isNull()).withColumn(
        "_term", search_term(F.col("name"), F.col("preferred_username"), F.col("email"))
    )
    acc = active(users)
    by_oid = acc.where(F.col("ms_oid").isNotNull()).groupBy(F.col("ms_oid").alias("_oid")).agg(
        F.min("id").alias("_oid_id"), F.count(F.lit(1)).alias("_oid_n")
    )
    by_email = acc.where(F.col("email").isNotNull()).groupBy(directory_key("email").alias("_ek")).agg(
        F.min("id").alias("_email_id"), F.count(F.lit(1)).alias("_email_n")
    )
    terms = ids.select(F.col("_term").alias("term")).where(F.col("term").isNotNull()).distinct()
    by_name = name_counts(terms, users).select("term", F.col("id").alias("_name_id"), F.col("accounts").alias("_name_n"))
    j = (
        ids.join(by_oid, ids["oid"] == by_oid["_oid"], "left")
        .join(by_email, directory_key(ids["email"]) == by_email["_ek"], "left")
        .join(by_name, ids["_term"] == by_name["term"], "left")
    )
    matched_by = (
        F.when(F.col("_oid_id").isNotNull(), F.lit("oid"))
        .when(F.col("_email_id").isNotNull(), F.lit("email"))
        .when(F.col("_name_id").isNotNull(), F.lit("name"))
        .otherwise(F.lit("none"))
    )
    return j.select(
        "seq",
        F.coalesce("_oid_id", "_email_id", "_name_id").alias("user_id"),
        matched_by.alias("matched_by"),
        F.coalesce("_oid_n", "_email_n", "_name_n", F.lit(0)).cast("long").alias("candidates"),
        "oid", "email", "name", "given_name", "family_name", "preferred_username",
    )


def provision(
    resolved: DataFrame, users: DataFrame, as_of: dt.datetime, link_by_name: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Outcomes (``seq, user_id, outcome, is_new_user``) and the next directory.

    oid matches are ``existing``; e-mail matches are ``linked_email`` and get the object id;
    name matches are ``review`` (or, with ``link_by_name``, linked when they are the sole,
    unlinked candidate); unmatched identities are ``created`` unless the new username is
    taken (``username_taken``). In one batch only the lowest ``seq`` per object id or new
    username writes; later ones are ``duplicate``.
    """
    # Read by several joins below, each of which would match all identities anew.
    resolved = materialize(resolved, "resolved")
    new_username = F.coalesce(
        F.when(F.length("preferred_username") > 0, F.col("preferred_username")), F.col("email")
    )
    r = resolved.withColumn("_new_username", F.when(F.col("matched_by") == "none", new_username))
    taken = users.select(directory_key("username").alias("_uk")).distinct().withColumn("_taken", F.lit(True))
    r = r.join(taken, directory_key(F.col("_new_username")) == F.col("_uk"), "left").drop("_uk")
    if link_by_name:
        linked_ids = users.where(F.col("ms_oid").isNotNull()).select(
            F.col("id").alias("_lid"), F.lit(True).alias("_has_oid")
        )
        r = r.join(linked_ids, r["user_id"] == linked_ids["_lid"], "left").drop("_lid")
        name_link = (F.col("candidates") == 1) & F.col("_has_oid").isNull()
    else:
        name_link = F.lit(False)
    first = (
        F.when(F.col("matched_by") == "oid", F.lit("existing"))
        .when(F.col("matched_by") == "email", F.lit("linked_email"))
        .when((F.col("matched_by") == "name") & name_link, F.lit("linked_name"))
        .when(F.col("matched_by") == "name", F.lit("review"))
        .when(F.col("_taken").isNotNull(), F.lit("username_taken"))
        .otherwise(F.lit("created"))
    )
    r = r.withColumn("outcome", first)
    writes = r.where(F.col("outcome").isin("linked_email", "linked_name", "created"))
    first_oid = writes.groupBy("oid").agg(F.min("seq").alias("_first_oid"))
    first_user = (
        writes.where(F.col("outcome") == "created")
        .groupBy(directory_key("_new_username").alias("_nk"))
        .agg(F.min("seq").alias("_first_user"))
    )
    r = r.join(first_oid, "oid", "left").join(first_user, directory_key(F.col("_new_username")) == F.col("_nk"), "left")
    dup = F.col("outcome").isin("linked_email", "linked_name", "created") & (
        (F.col("seq") != F.col("_first_oid")) | F.coalesce(F.col("seq") != F.col("_first_user"), F.lit(False))
    )
    r = r.withColumn("outcome", F.when(dup, F.lit("duplicate")).otherwise(F.col("outcome")))
    # The decided rows feed both the next directory and the outcomes: write them once.
    r = materialize(r.drop("_nk"), "provisioning")
    created = credentials.spread_for_hashing(
        assign_ids(r.where(F.col("outcome") == "created"), ["seq"], users.select("id"))
    )
    ts = ntz(as_of)
    secret = credentials.random_secret()
    new_rows = created.select(
        "id",
        F.col("_new_username").alias("username"),
        "email",
        F.col("oid").alias("ms_oid"),
        F.col("name").alias("full_name"),
        F.col("given_name").alias("first_name"),
        F.col("family_name").alias("last_name"),
        credentials.hash_column(secret).alias("hashed_password"),
        F.lit(True).alias("is_active"),
        F.lit(None).cast("int").alias("manager"),
        *[F.lit(None).cast("string").alias(c) for c in ("unit", "job", "branche", "cpf_cnpj", "registration_number",
                                                         "profile_picture_url")],
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
    # Several identities can link one account: the last one's object id stands.
    links = r.where(F.col("outcome").isin("linked_email", "linked_name")).groupBy(F.col("user_id").alias("id")).agg(
        F.max_by("oid", "seq").alias("_link_oid")
    )
    nxt = users.join(links, "id", "left").withColumns(
        {
            "ms_oid": F.coalesce(F.col("_link_oid"), F.col("ms_oid")),
            "updated_at": F.when(F.col("_link_oid").isNotNull(), ts).otherwise(F.col("updated_at")),
        }
    ).select(*USER_COLUMNS)
    outcomes = r.join(created.select("seq", F.col("id").alias("_new_id")), "seq", "left").select(
        "seq",
        F.when(F.col("outcome").isin("existing", "linked_email", "linked_name"), F.col("user_id"))
        .when(F.col("outcome") == "created", F.col("_new_id"))
        .alias("user_id"),
        "outcome",
        (F.col("outcome") == "created").alias("is_new_user"),
    )
    return outcomes, nxt.unionByName(new_rows.select(*USER_COLUMNS))

