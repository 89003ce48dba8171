"""Session lineage on small built ledgers: chains, cycles and broken links."""

import datetime as dt
from collections import Counter

from staffgate.operators.lineage import ended_sessions, session_roots

T0 = dt.datetime(2025, 11, 1)
SCHEMA = "id long, token string, type string, parent_token string"


def test_roots_depths_and_cycles(spark):
    rows = [
        (1, "r1", "refresh", ""),  # login
        (2, "a1", "access", "r1"),
        (3, "r2", "refresh", "r1"),  # rotation
        (4, "r3", "refresh", "r2"),
        (5, "a3", "access", "r3"),
        (6, "x1", "refresh", "x2"),  # x1 and x2 point at each other
        (7, "x2", "refresh", "x1"),
        (8, "s1", "refresh", "s1"),  # its own parent
        (9, "u1", "access", "nobody"),  # unknown parent: a root
        (10, "n1", "refresh", None),
        (11, "r1", "refresh", "zz"),  # same string as row 1; row 1 has the lower id
        (12, "c1", "access", "x1"),  # leads into the cycle
    ]
    got = {r["id"]: (r["root_id"], r["depth"]) for r in session_roots(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: (1, 0), 2: (1, 1), 3: (1, 1), 4: (1, 2), 5: (1, 3),
        6: (None, None), 7: (None, None), 8: (None, None), 9: (9, 0), 10: (10, 0), 11: (11, 0),
        12: (None, None),
    }


def test_long_chain_needs_few_rounds(spark):
    n = 300
    rows = [(1, "t1", "refresh", "")] + [(i, f"t{i}", "refresh", f"t{i - 1}") for i in range(2, n + 1)]
    got = {r["id"]: (r["root_id"], r["depth"]) for r in session_roots(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (1, i - 1) for i in range(1, n + 1)}


def test_repeated_and_odd_rows(spark):
    """A row that is held twice counts twice at every link; rows without a type can't be parents."""
    rows = [
        (1, "r1", "refresh", ""), (1, "r1", "refresh", ""), (2, "r2", "refresh", "r1"), (2, "r2", "refresh", "r1"), (3, "a2", "access", "r2"),
        (4, None, "refresh", "r2"), (5, "o1", None, "r1"), (6, "a3", "access", "o1"), (7, "x", "refresh", "x"),
    ]
    got = Counter(map(tuple, session_roots(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == {(1, 1, 0): 2, (2, 1, 1): 4, (3, 1, 2): 4, (4, 1, 2): 4, (5, 1, 1): 2, (6, 6, 0): 1, (7, None, None): 1}
    assert session_roots(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ledger_is_not_read_again_for_known_links(spark, tmp_path):
    rows = [(1, "r1", "refresh", "", T0), (2, "a1", "access", "r1", T0), (3, "r2", "refresh", "r1", T0), (4, "n", "refresh", "", None)]
    spark.createDataFrame(rows, SCHEMA + ", expires_at timestamp_ntz").write.parquet(str(tmp_path / "ledger"))
    tokens = spark.read.parquet(str(tmp_path / "ledger"))
    roots = session_roots(tokens)
    ended = ended_sessions(tokens, roots, T0 + dt.timedelta(days=1))
    assert tokens.inputFiles() and not roots.inputFiles() and not ended.inputFiles()
    assert sorted(map(tuple, ended.collect())) == [(1, 1, T0), (2, 1, T0), (3, 1, T0)]
