"""Rows that once corrupted a result: repeated matches, odd tokens, split extracts, unusual accents."""

import datetime as dt

from pyspark.sql import functions as F

from staffgate.functions.folding import fold
from staffgate.functions.tokens import epoch_to_ntz
from staffgate.operators import identity
from staffgate.plans import ledger
from staffgate.sources.tables import Tables
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 12, 8)


def test_accents_in_any_form_are_folded(spark):
    names = spark.createDataFrame([("JOS\u00c9",), ("JOSE\u0301",), ("Nguy\u1ec5n",)], "name string")
    assert [row[0] for row in names.select(fold(F.col("name"))).collect()] == ["jose", "jose", "nguyen"]


def test_impossible_expiry_is_null(spark):
    seconds = spark.createDataFrame([(1e30,), (-1e30,), (1.5,)], "s double")
    assert [row[0] for row in seconds.select(epoch_to_ntz(F.col("s"))).collect()] == [None, None, dt.datetime(1970, 1, 1, 0, 0, 1, 500_000)]


def test_identities_that_share_an_account_write_it_once(spark):
    users = Tables(spark, data_dir("sf0.001")).dir_users.limit(5)
    account = users.first()
    resolved = spark.createDataFrame(
        [(1, account.id, "email", 1, "first", "a@b.c"), (2, account.id, "email", 1, "second", "a@b.c")],
        "seq long, user_id long, matched_by string, candidates long, oid string, email string",
    ).withColumns({c: F.lit(None).cast("string") for c in ("name", "given_name", "family_name", "preferred_username")})
    _, directory = identity.provision(resolved, users, AS_OF)
    rows = directory.collect()
    assert len(rows) == len({row.id for row in rows}) == 5
    assert next(row.ms_oid for row in rows if row.id == account.id) == "second"


def test_appended_sessions_can_be_written(spark, tmp_path):
    out = ledger.append_sessions(spark, data_dir("sf0.001"))
    out.write.parquet(str(tmp_path / "appended"))
    assert out.columns[:3] == ["seq", "type", "id"] and len(set(out.columns)) == len(out.columns) == 11
