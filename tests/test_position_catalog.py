"""The position catalog and its merge against plain loops over the tables."""

import datetime as dt
from collections import defaultdict

import pytest

from staffgate.plans import hr, sync
from staffgate.sources.tables import Tables
from tests.conftest import data_dir

COMPANIES = {1, 2, 3, 4, 7, 8, 10}
BRANCHES = {1, 3, 5, 6, 8, 10, 11, 30}


def expected_catalog(t):
    people = {row.person_id for row in t.hr_person.collect()}
    departments = {row.department_code for row in t.hr_department.collect() if row.scope == "G"}
    companies = {row.company_id: row.company_abbr for row in t.hr_company.collect()}
    branches = {row.branch_id: row.branch_abbr for row in t.hr_branch.collect()}
    titles, assigned = defaultdict(list), defaultdict(list)
    for row in t.hr_job_title.collect():
        if row.scope == "E":
            titles[row.org_ref, row.position_code].append(row.name)
    for row in t.hr_assignment.collect():
        if row.start_at is not None:
            assigned[row.contract_id].append(row)
    catalog = set()
    for contract in t.hr_contract.collect():
        still_open = contract.end_at is not None and contract.end_at < dt.datetime(1900, 1, 1)
        branch = contract.branch_id
        if not (still_open and contract.person_id in people and contract.contract_id > 0 and contract.company_id in COMPANIES):
            continue
        if branch in branches and branch not in BRANCHES:
            continue
        prefix = companies[contract.company_id] if branch == 0 else branches.get(branch)
        rows = assigned[contract.contract_id]
        for row in rows:
            if row.start_at == max(one.start_at for one in rows) and row.department_code in departments and branch is not None:
                for name in titles[branch * 1_000_000 + contract.company_id, row.position_code]:
                    catalog.add((f"{prefix or ''}-{row.position_code}", name, row.department_code, prefix))
    return catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_and_merge(spark, scale):
    base = data_dir(scale)
    t = Tables(spark, base)
    expected = expected_catalog(t)
    found = hr.position_catalog(spark, base)
    assert found.columns == ["erp_id", "name", "department_id", "branch"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    merged = {row.erp_id: (row.name, row.department_id, row.branch) for row in t.dir_positions.collect()}
    for erp_id, name, department_id, branch in sorted(expected, key=lambda row: (row[2], row[1])):
        merged[erp_id] = name, department_id, branch
    out = sync.upsert_positions(spark, base).collect()
    assert {row.erp_id: (row.name, row.department_id, row.branch) for row in out} == merged
    assert len({row.id for row in out}) == len(out) == len(merged)
