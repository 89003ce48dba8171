"""Token lineage: follow parent links back to the login that started each session.

A row's parent is the lowest-id refresh row whose token equals its
``parent_token``. Roots are found by pointer jumping: every round, each
unsettled row replaces its pointer by its target's pointer (doubling the
distance covered) or, when the target is settled, takes the target's root.
After round k every row within 2^k links of its root is settled, so a round
that settles nothing proves the remaining rows never reach a root: they sit
on, or lead into, a cycle, and keep a NULL root. Each round is one join on
ids. Only the rows it moved are checkpointed to the shared folder: settled
rows stay where they were written, the plan stays short, and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgate.functions.timestamps import ntz
from staffgate.runtime import work_dir


def parent_links(tokens: DataFrame, refresh: DataFrame) -> DataFrame:
    """``tokens`` with ``parent_id`` in place of ``parent_token``; NULL, '' or unknown parent tokens make a root.

    Rows that name no parent are set aside, since their equal keys would all meet in one task.
    """
    parents = refresh.groupBy(F.col("token").alias("parent_token")).agg(F.min("id").alias("parent_id"))
    named = F.coalesce(F.col("parent_token") != "", F.lit(False))
    linked = tokens.where(named).join(parents, "parent_token", "left").drop("parent_token")
    return linked.unionByName(tokens.where(~named).drop("parent_token").withColumn("parent_id", F.lit(None).cast("long")))


def session_roots(tokens: DataFrame) -> DataFrame:
    """``id, root_id, depth`` for every ledger row; rows that never reach a root get NULLs.

    Only refresh tokens can be parents, so links are followed among those; the other rows take
    their parent's root in one last join.
    """
    work_dir(tokens.sparkSession)
    is_refresh = F.coalesce(F.col("type") == "refresh", F.lit(False))
    rows = tokens.select("id", "parent_token", is_refresh.alias("is_refresh"))
    links = parent_links(rows, tokens.where(is_refresh)).checkpoint()
    alone = links.where("parent_id is null").select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"), "is_refresh")
    linked = links.where("parent_id is not null")
    none = F.lit(None).cast("long")

    settled = alone.where("is_refresh").drop("is_refresh")
    moving = linked.where("is_refresh").select("id", F.col("parent_id").alias("anc"), F.lit(1).alias("depth"))
    found = left = True
    while found and left:
        # A target has a root or, while it is moving itself, a pointer to go on from.
        targets = settled.withColumn("next", none).unionByName(moving.withColumnRenamed("anc", "next").withColumn("root_id", none))
        moved = moving.join(targets.withColumnsRenamed({"id": "anc", "depth": "further"}), "anc").select(
            "id", F.col("next").alias("anc"), "root_id", (F.col("depth") + F.col("further")).alias("depth")
        ).checkpoint()
        settled = settled.unionByName(moved.where("root_id is not null").drop("anc"))
        moving = moved.where("root_id is null").drop("root_id")
        found, left = moved.agg(F.count("root_id"), F.count_if(F.col("root_id").isNull())).first()

    roots = settled.unionByName(moving.select("id", none.alias("root_id"), F.lit(None).cast("int").alias("depth")))
    parents = roots.select(F.col("id").alias("parent_id"), "root_id", (F.col("depth") + 1).alias("depth"))
    attached = linked.where("not is_refresh").join(parents, "parent_id").select("id", "root_id", "depth")
    return roots.unionByName(attached).unionByName(alone.where("not is_refresh").drop("is_refresh"))


def session_summary(tokens: DataFrame, roots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per session root: owner, span, row counts and how the session ended.

    The newest refresh row tells how a session ended, or its newest row if it has no refresh row.
    """
    rows = tokens.join(roots.where(F.col("root_id").isNotNull()), "id")
    newest = F.max_by(F.struct("revoked", "expires_at"), F.struct(F.col("type") == "refresh", "created_at", "id"))
    per_root = rows.groupBy("root_id").agg(
        F.max("created_at").alias("last_at"),
        F.count_if(F.col("type") == "refresh").alias("refresh_rows"),
        F.count_if(F.col("type") == "access").alias("access_rows"),
        newest.alias("_last"),
    )
    root_rows = tokens.select(F.col("id").alias("root_id"), "user_id", F.col("created_at").alias("started_at"))
    state = (
        F.when(F.col("_last.revoked") == F.lit(True), F.lit("revoked"))
        .when(F.col("_last.expires_at") <= ntz(as_of), F.lit("expired"))
        .otherwise(F.lit("open"))
    )
    return per_root.join(root_rows, "root_id").select(
        "root_id", "user_id", "started_at", "last_at", "refresh_rows", "access_rows", state.alias("state")
    )


def ended_sessions(tokens: DataFrame, roots: DataFrame, before: dt.datetime) -> DataFrame:
    """``id, root_id, ended_at`` of every row of the sessions whose tokens all expired before ``before``.

    The rows are needed twice, to judge the sessions and to list the ended ones, and are checkpointed in between.
    """
    work_dir(tokens.sparkSession)
    rows = tokens.select("id", "expires_at").join(roots.where(F.col("root_id").isNotNull()).select("id", "root_id"), "id").checkpoint()
    expired = F.every(F.coalesce(F.col("expires_at") < ntz(before), F.lit(False)))
    sessions = rows.groupBy("root_id").agg(F.max("expires_at").alias("ended_at"), expired.alias("_expired"))
    return rows.join(sessions.where("_expired"), "root_id").select("id", "root_id", "ended_at")


def duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per end state: session count and approximate 50th, 90th and 99th percentile durations.

    ``percentile_approx`` returns observed values whose rank is within ``count / accuracy``
    of the exact rank, from mergeable per-partition sketches.
    """
    seconds = F.timestamp_diff("SECOND", F.col("started_at"), F.col("last_at"))
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("state").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "state", "sessions", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )
