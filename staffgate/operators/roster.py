"""Derive staff, leavers and positions from the raw HR tables.

Every function takes and returns DataFrames. Top-1-per-key steps are
aggregations (``max_by``) rather than windows, so a hot key such as a blank
tax id is combined map-side before the shuffle instead of landing whole in one
task. The small code tables (companies, branches, departments, job titles) are
joined without hints: Spark broadcasts them when their measured size is under
the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.functions.timestamps import ntz
from staffgate.functions.text import starts_with_non_space
from staffgate.rules import Rules

PERSON_COLUMNS = ["person_id", "tax_id", "full_name", "blocked", "person_class", "state_id"]
CONTRACT_COLUMNS = [
    "person_id", "contract_id", "end_at", "company_id", "branch_id", "registration_number", "started_at",
]


def _top_by(df: DataFrame, key: str, order: Column | str, columns: list[str]) -> DataFrame:
    """The whole row with the greatest ``order`` for each ``key`` (NULL keys form one group)."""
    picked = df.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("_row"))
    return picked.select("_row.*")


def latest_registration(person: DataFrame) -> DataFrame:
    """Newest person row (highest ``person_id``) per raw tax id, before any filter."""
    return _top_by(person, "tax_id", F.col("person_id"), PERSON_COLUMNS)


def latest_contract(contract: DataFrame) -> DataFrame:
    """Each person's contract with the highest ``contract_id``, whatever its dates."""
    return _top_by(contract, "person_id", F.col("contract_id"), CONTRACT_COLUMNS)


def current_assignment(contract: DataFrame, assignment: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Contracts joined to their assignment rows with the greatest non-NULL start date.

    Ties and repeated rows all survive; contracts without a dated assignment drop out.
    The greatest start per contract is a partial aggregate, and joining back on
    ``(contract_id, start_at)`` spreads a contract with many rows over many tasks.
    """
    dated = assignment.where(F.col("start_at").isNotNull())
    latest = dated.groupBy("contract_id").agg(F.max("start_at").alias("start_at"))
    current = dated.join(latest, ["contract_id", "start_at"], "left_semi")
    return contract.select("contract_id", "person_id", "company_id", "branch_id", "end_at", *carry).join(
        current.select("contract_id", "start_at", "department_code", "position_code"), "contract_id"
    )


def org_ref(branch_id: Column, company_id: Column, rules: Rules = Rules()) -> Column:
    """Packed organisation key of job titles: branch * 1,000,000 + company."""
    return branch_id.cast("long") * F.lit(rules.org_ref_branch_factor) + company_id.cast("long")


def titles(job_title: DataFrame, rules: Rules = Rules()) -> DataFrame:
    return job_title.where(F.col("scope") == rules.title_scope).select(
        "org_ref", "position_code", F.col("name").alias("title_name")
    )


def general_departments(department: DataFrame, rules: Rules = Rules()) -> DataFrame:
    return department.where(F.col("scope") == rules.department_scope).select(
        "department_code", F.col("name").alias("department_name")
    )


def enrich_org(
    current: DataFrame,
    job_title: DataFrame,
    company: DataFrame,
    branch: DataFrame,
    department: DataFrame,
    rules: Rules = Rules(),
    department_required: bool = False,
    company_required: bool = True,
) -> DataFrame:
    """Attach job title, company, branch and department to current assignments.

    Job titles of the title scope join inner on the packed org key and the
    position code (two titles for one key give two rows); companies join inner
    unless ``company_required`` is false; branches join left; general-scope
    departments join left, or inner when ``department_required``.
    """
    with_ref = current.withColumn("org_ref", org_ref(F.col("branch_id"), F.col("company_id"), rules))
    out = with_ref.join(titles(job_title, rules), ["org_ref", "position_code"])
    out = out.join(
        company.select("company_id", "company_abbr"), "company_id", "inner" if company_required else "left"
    )
    out = out.join(branch.select("branch_id", "branch_abbr", F.lit(True).alias("_branch_found")), "branch_id", "left")
    departments = general_departments(department, rules)
    if department_required:
        out = out.join(departments, "department_code")
    else:
        departments = departments.withColumnRenamed("department_code", "_dept_code")
        out = out.join(departments, out["department_code"] == departments["_dept_code"], "left").withColumn(
            "department_code", F.col("_dept_code")
        ).drop("_dept_code")
    return out.drop("org_ref")


def label_prefix(branch_id: Column, company_abbr: Column, branch_abbr: Column) -> Column:
    """Company abbreviation for branch 0, else the branch's abbreviation (NULL when missing)."""
    return F.when(branch_id == 0, company_abbr).otherwise(branch_abbr)


def job_label(prefix: Column, position_code: Column) -> Column:
    """``prefix-code``; a missing prefix gives '-code'."""
    return F.concat(F.coalesce(prefix, F.lit("")), F.lit("-"), position_code.cast("string"))


def unit_label(branch_abbr: Column, company_abbr: Column) -> Column:
    """The branch's abbreviation when known, else the company's."""
    return F.coalesce(branch_abbr, company_abbr)


def with_org_labels(df: DataFrame) -> DataFrame:
    """Add ``job`` and ``unit`` from joined company and branch abbreviations."""
    prefix = label_prefix(F.col("branch_id"), F.col("company_abbr"), F.col("branch_abbr"))
    return df.withColumn("job", job_label(prefix, F.col("position_code"))).withColumn(
        "unit", unit_label(F.col("branch_abbr"), F.col("company_abbr"))
    )


def org_labels(current: DataFrame, company: DataFrame, branch: DataFrame) -> DataFrame:
    """Directory job and unit labels of each distinct (contract, position) of current assignments."""
    pairs = current.select("contract_id", "position_code", "company_id", "branch_id").dropDuplicates(
        ["contract_id", "position_code"]
    )
    joined = pairs.join(company.select("company_id", "company_abbr"), "company_id", "left").join(
        branch.select("branch_id", "branch_abbr"), "branch_id", "left"
    )
    return with_org_labels(joined).select("contract_id", "position_code", "job", "unit")


def _company_ok(rules: Rules) -> Column:
    return F.col("_company_found") & (F.col("company_id") != rules.excluded_company)


def _eligible(rules: Rules) -> Column:
    """Shared conditions of staff and leavers under SQL's three-valued logic."""
    return (
        (F.col("blocked") != rules.blocked_flag)
        & F.col("person_class").isNotNull()
        & _company_ok(rules)
    )


def active_condition(rules: Rules = Rules()) -> Column:
    """Staff: eligible, named, with a non-terminated class or an open contract."""
    return (
        _eligible(rules)
        & starts_with_non_space(F.col("tax_id"))
        & starts_with_non_space(F.col("full_name"))
        & (
            (F.col("person_class") != rules.terminated_class)
            | (F.col("end_at") < ntz(rules.open_contract_before))
        )
    )


def leaver_condition(rules: Rules = Rules()) -> Column:
    """Leavers: eligible, of the terminated class, with a contract ended after the cut-off."""
    return (
        _eligible(rules)
        & (F.col("person_class") == rules.terminated_class)
        & (F.col("end_at") > ntz(rules.leaver_ended_after))
    )


def registrations_with_contracts(person: DataFrame, contract: DataFrame, company: DataFrame) -> DataFrame:
    """Latest registration joined to its latest contract, with a flag for a known company."""
    regs = latest_registration(person)
    contracts = latest_contract(contract)
    known = company.select("company_id", F.lit(True).alias("_company_found"))
    return (
        regs.join(contracts.drop("started_at"), "person_id")
        .join(known, "company_id", "left")
        .withColumn("_company_found", F.coalesce(F.col("_company_found"), F.lit(False)))
    )


def classify_employment(
    person: DataFrame, contract: DataFrame, company: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Label each latest registration 'active', 'leaver' or 'neither' from its latest contract."""
    rows = registrations_with_contracts(person, contract, company)
    label = (
        F.when(active_condition(rules), F.lit("active"))
        .when(leaver_condition(rules), F.lit("leaver"))
        .otherwise(F.lit("neither"))
    )
    return rows.select("person_id", "tax_id", "contract_id", label.alias("label"))


def active_roster(
    person: DataFrame,
    contract: DataFrame,
    assignment: DataFrame,
    department: DataFrame,
    job_title: DataFrame,
    company: DataFrame,
    branch: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Current staff as the sync consumes them: one row per current assignment and title.

    ``username`` is the raw tax id. A person appears once per tied current
    assignment, repeated assignment row and duplicated job title.
    """
    staff = registrations_with_contracts(person, contract, company).where(active_condition(rules))
    current = current_assignment(
        staff, assignment, carry=("tax_id", "full_name", "state_id", "registration_number")
    )
    enriched = with_org_labels(enrich_org(current, job_title, company, branch, department, rules))
    return enriched.select(
        F.col("tax_id").alias("username"),
        "full_name",
        "state_id",
        "registration_number",
        "job",
        "department_code",
        "unit",
        "person_id",
    ).withColumnRenamed("department_code", "department")


def leavers(person: DataFrame, contract: DataFrame, company: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Terminated staff to disable: raw tax id as ``username``, one row per raw tax id."""
    rows = registrations_with_contracts(person, contract, company).where(leaver_condition(rules))
    return rows.select(F.col("tax_id").alias("username"), F.lit(False).alias("is_active"), "person_id")


def position_catalog(
    person: DataFrame,
    contract: DataFrame,
    assignment: DataFrame,
    department: DataFrame,
    job_title: DataFrame,
    company: DataFrame,
    branch: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Distinct positions held under open contracts of the listed companies and branches."""
    open_contracts = contract.join(person.select("person_id"), "person_id", "left_semi").where(
        (F.col("contract_id") > 0) & (F.col("end_at") < ntz(rules.position_open_before))
    )
    current = current_assignment(open_contracts, assignment)
    listed_company = company.where(F.col("company_id").isin(list(rules.position_companies)))
    enriched = enrich_org(current, job_title, listed_company, branch, department, rules, department_required=True)
    kept = enriched.where(
        F.col("branch_id").isin(list(rules.position_branches)) | F.col("_branch_found").isNull()
    )
    prefix = label_prefix(F.col("branch_id"), F.col("company_abbr"), F.col("branch_abbr"))
    return kept.select(
        job_label(prefix, F.col("position_code")).alias("erp_id"),
        F.col("title_name").alias("name"),
        F.col("department_code").alias("department_id"),
        prefix.alias("branch"),
    ).distinct()


def department_catalog(department: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """General-scope departments in directory shape: ``erp_id`` (code as text) and ``name``."""
    return department.where(F.col("scope") == rules.department_scope).select(
        F.col("department_code").cast("string").alias("erp_id"), "name"
    )
