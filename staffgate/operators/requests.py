"""The service's request log: one row per request, parsed bodies, arrival statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.functions.text import bearer_token
from staffgate.functions.tokens import is_object, is_type

LATE_AFTER_SECONDS = 600
BODY_KINDS = ("sso", "user_create", "user_patch", "user_delete", "password_reset")
BODYLESS_KINDS = ("login", "refresh", "logout", "api", "validate")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def distinct_requests(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``seq``. Repeated lines are whole-row copies, so removing exact duplicates
    (a hash aggregation with map-side combining) leaves one row per request. Projecting
    ``columns`` (which must include ``seq``) first lets the scan read only those."""
    return (log if columns is None else log.select(*columns)).distinct()


def of_kind(log: DataFrame, *kinds: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct requests of the given kinds, optionally only the named columns."""
    return distinct_requests(log.where(F.col("kind").isin(*kinds)), columns)


# Columns each kind of request is judged on.
TOKEN_CHECK = ["seq", "at", "cookie_access", "authorization"]
PROTECTED_CALL = ["seq", "at", "cookie_access", "authorization", "requires_manager"]
SESSION_CALL = ["seq", "at", "user_id", "cookie_access", "cookie_refresh", "new_access", "new_refresh"]
WITH_BODY = ["seq", "at", "body"]


def is_late(delay_seconds: int = LATE_AFTER_SECONDS) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("at"), F.col("logged_at")) > F.lit(delay_seconds * 1_000_000)


def presented_token(log: DataFrame) -> Column:
    """The access token a request presents: the cookie, else a bearer authorization."""
    return F.coalesce(F.col("cookie_access"), bearer_token("authorization"))


def body(log_body: Column | None = None) -> Column:
    """The JSON body as a VARIANT (NULL when it does not parse)."""
    return F.try_parse_json(F.col("body") if log_body is None else log_body)


def field(v: Column, name: str, as_type: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{name}", as_type)


def field_variant(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def present(v: Column, name: str) -> Column:
    """The key exists in the object (its value may be JSON null)."""
    return field_variant(v, name).isNotNull()


def present_non_null(v: Column, name: str) -> Column:
    f = field_variant(v, name)
    return f.isNotNull() & ~F.coalesce(F.is_variant_null(f), F.lit(False))


def body_ok(v: Column) -> Column:
    """Whether the body (parsed into the VARIANT ``v``) fits the request kind."""
    obj = is_object(v)
    has_int_id = is_type(field_variant(v, "id"), *INTEGER_TYPES)
    kind = F.col("kind")
    return (
        F.when(kind.isin(*BODYLESS_KINDS), F.col("body").isNull())
        .when(kind.isin("user_patch", "user_delete"), obj & has_int_id)
        .when(
            kind == "password_reset",
            obj & present_non_null(v, "hashed_password") & (present_non_null(v, "id") | present_non_null(v, "email")),
        )
        .when(kind.isin("sso", "user_create"), obj)
        .otherwise(F.lit(False))
    )


def with_body_check(log: DataFrame) -> DataFrame:
    """Distinct requests with ``body_ok``: whether the JSON body fits the request kind."""
    rows = distinct_requests(log).withColumn("_v", body())
    return rows.withColumn("body_ok", F.coalesce(body_ok(F.col("_v")), F.lit(False))).drop("_v")


def arrival_lag(log: DataFrame, delay_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per kind: lines, distinct requests, repeats, late requests and the greatest lag.

    Lines are first reduced per ``seq`` (a partial aggregate), so the per-kind
    step needs no distinct-count expansion.
    """
    per_seq = log.groupBy("kind", "seq").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(is_late(delay_seconds).cast("int")).alias("_late"),
        F.max(F.timestamp_diff("MICROSECOND", F.col("at"), F.col("logged_at"))).alias("_lag"),
    )
    return per_seq.groupBy("kind").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("requests"),
        (F.sum("_lines") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.sum("_late").cast("long").alias("late"),
        F.floor(F.max("_lag") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def daily_logins(log: DataFrame, users: DataFrame) -> DataFrame:
    """Logins per day and unit with distinct users (unknown accounts count under a NULL unit)."""
    logins = of_kind(log, "login", columns=["seq", "at", "user_id"]).where(F.col("user_id").isNotNull())
    per_user = logins.groupBy(F.to_date("at").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    units = users.select(F.col("id").alias("user_id"), "unit")
    return per_user.join(units, "user_id", "left").groupBy("day", "unit").agg(
        F.sum("_n").cast("long").alias("logins"), F.count(F.lit(1)).alias("users")
    )


def approx_daily_active_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day who logged in, rotated or logged out."""
    rows = log.where(F.col("kind").isin("login", "refresh", "logout") & F.col("user_id").isNotNull())
    return rows.groupBy(F.to_date("at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users")
    )


def date_context(days: DataFrame, col: str = "day") -> DataFrame:
    """Reporting-period labels of each date: long and ISO forms, previous week and month."""
    d = F.col(col)
    monday = F.date_sub(d, F.weekday(d))
    prev_monday = F.date_sub(monday, 7)
    last_month = F.date_sub(d, F.dayofmonth(d))
    return days.select(
        d.alias("day"),
        F.date_format(d, "MMMM dd, yyyy").alias("date_str"),
        F.date_format(d, "yyyy-MM-dd").alias("date_iso"),
        F.date_format(prev_monday, "yyyy-MM-dd").alias("last_week_start"),
        F.date_format(F.date_add(prev_monday, 6), "yyyy-MM-dd").alias("last_week_end"),
        F.date_format(d, "MMMM yyyy").alias("month_label"),
        F.year(d).alias("year"),
        F.date_format(last_month, "MMMM yyyy").alias("last_month"),
        F.date_format(last_month, "yyyy-MM").alias("last_month_iso"),
    )
