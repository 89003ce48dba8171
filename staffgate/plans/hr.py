"""Jobs over the HR source alone: registrations, contracts, assignments, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgate.functions.text import clean_tax_id, first_name, last_name
from staffgate.operators import roster as R
from staffgate.rules import Rules
from staffgate.sources.tables import Tables, load_hr_extracts


def roster_of(t: Tables, rules: Rules = Rules()) -> DataFrame:
    return R.active_roster(
        t.hr_person, t.hr_contract, t.hr_assignment, t.hr_department, t.hr_job_title, t.hr_company,
        t.hr_branch, rules,
    )


def leavers_of(t: Tables, rules: Rules = Rules()) -> DataFrame:
    return R.leavers(t.hr_person, t.hr_contract, t.hr_company, rules)


def current_of(t: Tables) -> DataFrame:
    return R.current_assignment(t.hr_contract, t.hr_assignment)


def active_roster(spark: SparkSession, base: str) -> DataFrame:
    """Current staff, one row per latest registration's current assignment and title."""
    return roster_of(Tables(spark, base))


def leavers(spark: SparkSession, base: str) -> DataFrame:
    """Terminated staff whose accounts must be disabled."""
    return leavers_of(Tables(spark, base))


def latest_registration(spark: SparkSession, base: str) -> DataFrame:
    """Newest person row for every raw tax id."""
    return R.latest_registration(Tables(spark, base).hr_person)


def latest_contract(spark: SparkSession, base: str) -> DataFrame:
    """Each person's contract with the highest id."""
    return R.latest_contract(Tables(spark, base).hr_contract)


def current_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Every contract with its latest-dated assignment rows."""
    return current_of(Tables(spark, base))


def enrich_org(spark: SparkSession, base: str) -> DataFrame:
    """Current assignments with title, department, company and branch attached."""
    t = Tables(spark, base)
    out = R.enrich_org(current_of(t), t.hr_job_title, t.hr_company, t.hr_branch, t.hr_department)
    return out.select(
        "contract_id", "position_code", "title_name", "department_code", "department_name", "company_id",
        "company_abbr", "branch_id", "branch_abbr",
    )


def classify_employment(spark: SparkSession, base: str) -> DataFrame:
    """Active, leaver or neither for each latest registration."""
    t = Tables(spark, base)
    return R.classify_employment(t.hr_person, t.hr_contract, t.hr_company)


def org_labels(spark: SparkSession, base: str) -> DataFrame:
    """Directory job and unit labels of current assignments."""
    t = Tables(spark, base)
    return R.org_labels(current_of(t), t.hr_company, t.hr_branch)


def clean_tax_ids(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned tax id of every person row."""
    person = Tables(spark, base).hr_person
    return person.select("person_id", "tax_id", clean_tax_id("tax_id").alias("cleaned"))


def split_names(spark: SparkSession, base: str) -> DataFrame:
    """First and last name of every person, split at the first space."""
    person = Tables(spark, base).hr_person
    return person.select(
        "person_id", "full_name", first_name("full_name").alias("first_name"),
        last_name("full_name").alias("last_name"),
    )


def department_catalog(spark: SparkSession, base: str) -> DataFrame:
    """General-scope source departments in directory shape."""
    return R.department_catalog(Tables(spark, base).hr_department)


def position_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Distinct positions of open contracts in the listed companies and branches."""
    t = Tables(spark, base)
    return R.position_catalog(
        t.hr_person, t.hr_contract, t.hr_assignment, t.hr_department, t.hr_job_title, t.hr_company, t.hr_branch
    )


def hr_extract_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each HR table, failing on any missing or malformed one."""
    return load_hr_extracts(spark, base)


def position_lookup(spark: SparkSession, base: str) -> DataFrame:
    """All directory positions with their ERP codes."""
    return Tables(spark, base).dir_positions.select("id", "erp_id", "name", "department_id", "branch")


def unit_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Active directory units with their ERP codes, in upper case and without trailing spaces.

    A code can belong to several units, as units entered twice keep their rows.
    """
    code = F.upper(F.rtrim("erp_id")).alias("erp_id")
    return Tables(spark, base).dir_units.where("active").select("id", code, "name", "branch")

