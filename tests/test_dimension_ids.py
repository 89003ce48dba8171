"""Roster labels mapped to directory unit and position ids."""

from staffgate.plans import hr, reconcile
from staffgate.sources.tables import Tables
from tests.conftest import data_dir


def test_one_row_per_roster_user_and_ids_exactly_for_known_labels(spark):
    base = data_dir("sf0.01")
    out = reconcile.map_dimension_ids(spark, base).collect()
    roster = reconcile.dedupe_roster(spark, base).collect()
    assert sorted(r["username"] for r in out) == sorted(r["username"] for r in roster)
    units = {r["erp_id"] for r in hr.unit_lookup(spark, base).collect()}
    jobs = {r["erp_id"] for r in Tables(spark, base).dir_positions.select("erp_id").collect()}
    assert all((r["unit_id"] is not None) == ((r["unit"] or "").rstrip(" ").upper() in units) for r in out)
    assert all((r["position_id"] is not None) == (r["job"] in jobs) for r in out)
    assert any(r["unit_id"] is not None for r in out)
