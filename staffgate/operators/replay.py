"""Replay of session requests in order, so that each one sees the ledger the earlier ones left.

Clients present tokens that earlier requests of the same log minted or revoked, so requests depend on each other
through token strings, and through owners: an old refresh token used again revokes all tokens its owner holds.
A loop over requests, or over the requests of one owner, would put the busiest account into one task. Instead:

* Every token string has a short history: it comes to the ledger, is revoked, is presented. One pass over the
  histories, sorted by token and time, judges every presentation as if the request that minted the token had succeeded.
* Whether that request succeeded depends on its own token, and so on. These chains are followed by pointer jumping, in
  a number of rounds that grows with the logarithm of the longest chain.
* What histories can't know of each other (breaches of an owner, tokens presented beside the judged one, a token minted by
  several requests) is taken from the pass before. Passes repeat until no outcome changes.

A request's outcome depends only on earlier ones. So outcomes that reproduce themselves are those of a one-by-one
replay, and every pass settles at least one more request; logs usually need two to four passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgate.functions.ids import ordered_ids
from staffgate.functions.timestamps import from_micros, micros
from staffgate.operators import ledger as L
from staffgate.operators.directory import active_by_id
from staffgate.operators.slices import until_stable
from staffgate.runtime import materialize

GRACE = L.GRACE_SECONDS * 1_000_000
# Order of what happens to one token in one request.
HELD, ASKED, MINTED, REVOKED = range(4)
EVENT = [
    "token", "at_us", "seq", "step", "owner", "expires_us", "revoked", "consumed_us", "breach_us", "breach_seq", "user_id", "is_active",
    "is_logout",
]


@dataclass
class TokenState:
    """The first ledger row of a token string at some point of the replay; ``source`` is the request that minted it."""

    owner: int
    expires: int
    revoked: bool
    consumed: int | None
    breach: tuple[int, int] | None
    source: int | None

    def until(self, moment: tuple[int, int]) -> None:
        """Take in a breach of the owner before ``moment``."""
        if not self.revoked and self.breach is not None and self.breach < moment:
            self.revoked, self.consumed = True, self.breach[0]

    def refresh_outcome(self, at: int, user_id: int | None, is_active: bool) -> str:
        if self.revoked and (self.consumed is None or self.consumed < at):
            return "reuse"
        if self.expires < at:
            return "invalid"
        return "owner_mismatch" if self.owner != user_id else "accepted" if is_active else "unknown_user"

    def logout_outcome(self, user_id: int | None) -> str:
        return "revoked" if self.revoked else "owner_mismatch" if self.owner != user_id else "accepted"


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through token histories, sorted by token and time, and judge every request that presents a known token."""
    token, state = None, None
    for batch in batches:
        judged = []
        for event in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
            if event.token != token:
                token, state = event.token, None
            moment = (event.at_us, event.seq)
            if state is not None:
                state.until(moment)
            if event.step in (HELD, MINTED):
                if state is None:
                    breach = None if event.breach_us is None else (int(event.breach_us), int(event.breach_seq))
                    source = event.seq if event.step == MINTED else None
                    state = TokenState(event.owner, event.expires_us, bool(event.revoked), event.consumed_us, breach, source)
            elif state is None:
                continue
            elif event.step == REVOKED:
                state.revoked, state.consumed = True, event.at_us + GRACE
            else:
                outcome = (
                    state.logout_outcome(event.user_id) if event.is_logout
                    else state.refresh_outcome(event.at_us, event.user_id, event.is_active)
                )
                if outcome == "accepted":
                    state.revoked, state.consumed = True, event.at_us + GRACE
                judged.append((event.seq, outcome, state.owner, state.source))
        yield pd.DataFrame(judged, columns=["seq", "outcome", "owner", "source"]).astype({"seq": "int64", "owner": "Int64", "source": "Int64"})


def _prepared(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Session requests with ``unknown``, their outcome if the ledger doesn't hold their refresh token, and ``fixed``, whether
    that is the outcome in any case."""
    columns = ["seq", "at", "kind", "user_id", "cookie_access", "cookie_refresh", "new_access", "new_refresh"]
    active = active_by_id(users)
    rows = requests.where(F.col("kind").isin("login", "refresh", "logout")).select(*columns)
    rows = rows.join(active, F.col("user_id") == F.col("_active_id"), "left")
    is_active, kind = F.col("_active_id").isNotNull(), F.col("kind")
    no_new = F.col("new_access").isNull() | F.col("new_refresh").isNull()
    no_old = F.col("cookie_access").isNull() | F.col("cookie_refresh").isNull()
    missing = F.when(kind == "login", F.col("user_id").isNull() | no_new).when(kind == "refresh", no_old | no_new).otherwise(no_old)
    unknown = (
        F.when(missing, "missing_token").when(kind == "login", "accepted").when(kind == "refresh", "not_found")
        .when(is_active, "revoked").otherwise("unknown_user")
    )
    fixed = missing | (kind == "login") | ((kind == "logout") & ~is_active)
    return rows.select(*columns, micros(F.col("at")).alias("at_us"), is_active.alias("is_active"), unknown.alias("unknown"), fixed.alias("fixed"))


def next_breach(points: DataFrame, breaches: DataFrame) -> DataFrame:
    """``points`` (``owner``, ``at_us``, ``seq``, ...) with ``breach``, the owner's first breach after each (``at_us``, ``seq``).

    Points meet the breaches of their own minute, and the first breach of any later minute, so that an owner with many of
    both is shared out by minute.
    """
    minute = F.expr("at_us div 60000000").alias("minute")
    moment = F.struct("at_us", "seq")
    marks = points.select("owner", "at_us", "seq", minute, F.struct(*points.columns).alias("point")).unionByName(
        breaches.select("owner", "at_us", "seq", minute, moment.alias("found")), allowMissingColumns=True,
    )
    # Newest first: a frame that only grows, where one that shrinks would be added up anew for every row.
    later = Window.partitionBy("owner", "minute").orderBy(F.desc("at_us"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    within = marks.withColumn("soon", F.min("found").over(later)).where("point is not null")
    minutes = marks.groupBy("owner", "minute").agg(F.min("found").alias("first"))
    after = Window.partitionBy("owner").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("owner", "minute", F.min("first").over(after).alias("eventually"))
    joined = within.join(minutes, ["owner", "minute"])
    return joined.select("point.*", F.coalesce("soon", "eventually").alias("breach"))


def _succeeded(nodes: DataFrame) -> DataFrame:
    """``seq`` and ``alive`` of requests, given ``alive`` where it is known and else the request (``source``) it depends on."""
    nodes = materialize(nodes, "replay-chains")
    while not nodes.where("alive is null").isEmpty():
        target = nodes.select(F.col("seq").alias("source"), F.col("source").alias("next"), F.col("alive").alias("known"))
        moved = nodes.where("alive is null").drop("alive").join(target, "source").select("seq", F.col("next").alias("source"), F.col("known").alias("alive"))
        nodes = materialize(nodes.where("alive is not null").unionByName(moved), "replay-chains")
    return nodes.select("seq", "alive")


def breaches_of(outcomes: DataFrame) -> DataFrame:
    """When owners of reused refresh tokens lost all they held."""
    return outcomes.where("outcome = 'reuse'").select("owner", "at_us", "seq")


class Replay:
    """Outcomes of a log's session requests (``outcomes``), and the ledger that they leave."""

    def __init__(self, requests: DataFrame, tokens: DataFrame, users: DataFrame):
        self.tokens = tokens
        self.requests = materialize(_prepared(requests, users), "replay-requests")
        minting = self.requests.where("kind in ('login', 'refresh') and unknown <> 'missing_token'")
        pairs = L.pair_rows(minting.select(
            "seq", "user_id", "at", F.col("new_access").alias("access"), F.col("new_refresh").alias("refresh"),
            F.when(F.col("kind") == "login", "").otherwise(F.col("cookie_refresh")).alias("parent"),
        ))
        self.minted = materialize(pairs.join(minting.select("seq", "at_us"), "seq"), "replay-minted")
        self.outcomes = self._settle()

    def _settle(self) -> DataFrame:
        asked = self.requests.where("not fixed")
        # Token strings are long and every pass shuffles them, so each is known by the first request that presents it.
        keys = materialize(asked.groupBy(F.col("cookie_refresh").alias("token")).agg(F.min("seq").alias("number")).where("token is not null"), "replay-tokens")
        numbered = lambda rows, label: materialize(rows.join(keys, "token").drop("token").withColumnRenamed("number", "token"), label)
        held = numbered(L.first_rows_by_token(self.tokens, keys), "replay-held")
        minted = numbered(self.minted.select("token", "at_us", "seq", "user_id", "expires_at"), "replay-minted-numbers")
        beside = asked.where("cookie_access <> cookie_refresh").select(F.col("cookie_access").alias("token"), "at_us", "seq")
        beside = numbered(beside, "replay-beside")
        questions = asked.select(
            F.col("cookie_refresh").alias("token"), "at_us", "seq", F.lit(ASKED).alias("step"), "user_id", "is_active",
            (F.col("kind") == "logout").alias("is_logout"),
        )
        questions = numbered(questions, "replay-questions")
        # Which tokens several requests minted is the same in every pass.
        several = minted.groupBy("token").count().where("count > 1").select("token")
        once = materialize(minted.join(several, "token", "left_anti"), "replay-minted-once")
        several = materialize(minted.join(several, "token", "left_semi"), "replay-minted-again")
        outcomes = self.requests.select("seq", "at_us", F.lit("accepted").alias("outcome"), F.lit(None).cast("long").alias("owner"))
        step = lambda before: self._judged(self._histories(questions, beside, held, once, several, before))
        return until_stable(step, outcomes, ["seq", "outcome", "owner"], "replay-outcomes")

    def _histories(
        self, questions: DataFrame, beside: DataFrame, held: DataFrame, once: DataFrame, several: DataFrame, before: DataFrame,
    ) -> DataFrame:
        """What happens to every presented token. What depends on other tokens is taken from the outcomes ``before``.

        Mints of tokens that only one request mints (``once``) always count here, those of tokens with ``several`` if accepted.
        """
        accepted, breaches = before.where("outcome = 'accepted'"), breaches_of(before)
        expires = micros(F.col("expires_at")).alias("expires_us")
        first = breaches.groupBy("owner").agg(F.min(F.struct("at_us", "seq")).alias("breach"))
        rows = held.select(
            "token", F.lit(-1).alias("at_us"), F.lit(-1).alias("seq"), F.lit(HELD).alias("step"), F.col("user_id").alias("owner"),
            expires, "revoked", micros(F.col("consumed_at")).alias("consumed_us"),
        ).join(first, "owner", "left")
        mints = once.unionByName(several.join(accepted.select("seq"), "seq", "left_semi"))
        mints = mints.select("token", "at_us", "seq", F.lit(MINTED).alias("step"), F.col("user_id").alias("owner"), expires)
        mints = next_breach(mints, breaches)
        beside = beside.join(accepted.select("seq"), "seq", "left_semi").withColumn("step", F.lit(REVOKED))
        events = rows
        for more in (mints, beside, questions):
            events = events.unionByName(more, allowMissingColumns=True)
        events = events.withColumns({"breach_us": F.col("breach.at_us"), "breach_seq": F.col("breach.seq")})
        ordered = events.select(*EVENT).repartition("token").sortWithinPartitions("token", "at_us", "seq", "step")
        return ordered.mapInPandas(_judge, "seq long, outcome string, owner long, source long")

    def _judged(self, histories: DataFrame) -> DataFrame:
        """Outcomes of all requests: those from the histories hold if the request that minted the token succeeded."""
        judged = self.requests.join(histories, "seq", "left").select(
            "seq", "at_us", "kind", "user_id", "unknown", F.coalesce("outcome", "unknown").alias("outcome"), "owner", "source",
        )
        judged = materialize(judged, "replay-judged")
        alive = F.when(F.col("outcome") != "accepted", False).when(F.col("source").isNull(), True)
        # Nothing depends on the last request of a session, so only requests whose tokens were presented are followed.
        sources = judged.where("source is not null").select(F.col("source").alias("seq")).distinct()
        minting = judged.where("kind <> 'logout'").select("seq", "source", alive.alias("alive")).join(sources, "seq", "left_semi")
        minting = _succeeded(minting)
        held = judged.join(minting.select(F.col("seq").alias("source"), "alive"), "source", "left")
        known = F.coalesce("alive", F.lit(True))
        return held.select(
            "seq", "at_us", "kind", "user_id", F.when(known, F.col("outcome")).otherwise(F.col("unknown")).alias("outcome"),
            F.when(known, F.col("owner")).alias("owner"),
        )

    def _presented(self) -> DataFrame:
        """The tokens that accepted rotations and logouts presented, and thereby revoked."""
        accepted = self.outcomes.where("outcome = 'accepted' and kind <> 'login'").select("seq")
        both = F.explode(F.array("cookie_access", "cookie_refresh")).alias("token")
        return self.requests.join(accepted, "seq", "left_semi").select(both, F.struct("at_us", "seq").alias("moment"))

    def _appended(self) -> DataFrame:
        """The minted rows of accepted requests, with the owner's next breach."""
        accepted = self.outcomes.where("outcome = 'accepted'").select("seq")
        rows = self.minted.join(accepted, "seq", "left_semi").withColumn("owner", F.col("user_id"))
        return next_breach(rows, breaches_of(self.outcomes)).withColumn("since", F.struct("at_us", "seq"))

    def ledger(self) -> DataFrame:
        """The ledger after the last request. Only rows whose token or owner the log touches change."""
        last = self._presented().groupBy("token").agg(F.max("moment").alias("last"))
        first = breaches_of(self.outcomes).groupBy(F.col("owner").alias("user_id")).agg(F.min(F.struct("at_us", "seq")).alias("breach"))
        presented, breached = F.col("last").isNotNull(), F.col("breach").isNotNull() & ~F.coalesce("revoked", F.lit(False))
        end = F.when(presented, F.col("last.at_us")).otherwise(F.col("breach.at_us"))
        state = {
            "revoked": F.lit(True), "updated_at": from_micros(end),
            "consumed_at": from_micros(end + F.when(presented, GRACE).otherwise(0)),
        }
        open_rows = self.tokens.select("id", "user_id", "token", "revoked").join(last, "token", "left").join(first, "user_id", "left")
        changed = open_rows.where(presented | breached).select("id", *[value.alias(name) for name, value in state.items()])
        appended = self._appended().join(last, "token", "left").withColumn("last", F.when(F.col("last") > F.col("since"), F.col("last")))
        appended = appended.withColumns({name: F.when(presented | breached, value).otherwise(F.col(name)) for name, value in state.items()})
        minute = F.expr("at_us div 60000000")
        appended = ordered_ids(appended, minute, ["at_us", "seq", F.desc("type")], self.tokens.select("id"))
        return L.apply_changes(self.tokens, changed, appended)

    def validity(self, keys: DataFrame) -> DataFrame:
        """For each token string of ``keys`` that the ledger comes to hold: ``since`` and ``until`` its first row was usable.

        Both are moments (``at_us``, ``seq``); ``until`` is NULL for tokens that nobody revoked.
        """
        start = F.struct(F.lit(-1).cast("long").alias("at_us"), F.lit(-1).cast("long").alias("seq"))
        first = breaches_of(self.outcomes).groupBy(F.col("owner").alias("user_id")).agg(F.min(F.struct("at_us", "seq")).alias("breach"))
        held = L.first_rows_by_token(self.tokens, keys).join(first, "user_id", "left").select(
            "token", start.alias("since"), F.when(F.col("revoked"), start).otherwise(F.col("breach")).alias("until"),
        )
        held = materialize(held, "replay-known")
        minted = self._appended().join(keys, "token", "left_semi").groupBy("token").agg(F.min(F.struct("since", "breach")).alias("row"))
        minted = minted.join(held, "token", "left_anti").select("token", "row.since", F.col("row.breach").alias("until"))
        rows = held.unionByName(minted)
        used = self._presented().join(rows.select("token", "since"), "token").where("moment > since")
        used = used.groupBy("token").agg(F.min("moment").alias("used"))
        return rows.join(used, "token", "left").select("token", "since", F.least("until", "used").alias("until"))


def forked_sessions(tokens: DataFrame) -> DataFrame:
    """Refresh tokens with several different successors, with how many of these were rotated in turn."""
    links = tokens.where("type = 'refresh' and parent_token <> ''").groupBy("parent_token", "token").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    )
    parents = links.select(F.col("parent_token").alias("token")).distinct().withColumn("rotated", F.lit(1))
    forks = links.join(parents, "token", "left").groupBy("parent_token").agg(
        F.count("*").alias("branches"), F.count("rotated").alias("continued"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
    ).where("branches > 1").withColumnRenamed("parent_token", "token")
    forks = materialize(forks, "forks")
    owners = L.first_rows_by_token(tokens, forks, ["id", "user_id"]).select("token", "user_id")
    return forks.join(owners, "token", "left").select("token", "user_id", "branches", "continued", "first_at", "last_at")
