"""Looking up token strings in a ledger that is much larger than the set of presented strings."""

from staffgate.operators import ledger as L
from staffgate.operators.marks import likely_in


def test_rows_without_a_presented_token_are_dropped_before_the_shuffle(spark, tmp_path, capsys):
    # Made-up token strings.
    spark.range(1000).selectExpr("id", "concat('token-', id % 500) token").write.parquet(f"{tmp_path}/ledger")
    tokens = spark.read.parquet(f"{tmp_path}/ledger")
    keys = spark.createDataFrame([("token-7",), ("token-499",), ("unknown",), (None,)], "token string")
    assert sorted(row.id for row in likely_in(tokens, "token", keys).collect()) == [7, 499, 507, 999]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = L.first_rows_by_token(tokens, keys, ["id"])
        assert sorted(map(tuple, found.collect())) == [("token-499", 499), ("token-7", 7)]
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in capsys.readouterr().out
