"""Documented column names and types of every input table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()

HR_PERSON = _schema(
    ("person_id", L), ("tax_id", S), ("full_name", S), ("blocked", S), ("person_class", I), ("state_id", S)
)
HR_CONTRACT = _schema(
    ("contract_id", L), ("person_id", L), ("end_at", T), ("company_id", L), ("branch_id", L),
    ("registration_number", S), ("started_at", T),
)
HR_ASSIGNMENT = _schema(("contract_id", L), ("start_at", T), ("department_code", L), ("position_code", L))
HR_DEPARTMENT = _schema(("department_code", L), ("scope", S), ("name", S))
HR_JOB_TITLE = _schema(("position_code", L), ("org_ref", L), ("scope", S), ("name", S))
HR_COMPANY = _schema(("company_id", L), ("company_abbr", S), ("company_name", S))
HR_BRANCH = _schema(("branch_id", L), ("branch_abbr", S), ("branch_name", S))

DIR_USERS = _schema(
    ("id", L), ("username", S), ("email", S), ("ms_oid", S), ("full_name", S), ("first_name", S),
    ("last_name", S), ("hashed_password", S), ("is_active", B), ("manager", I), ("unit", S), ("job", S),
    ("branche", S), ("cpf_cnpj", S), ("registration_number", S), ("profile_picture_url", S),
    ("created_at", T), ("updated_at", T),
)
DIR_DEPARTMENTS = _schema(("id", L), ("erp_id", S), ("name", S), ("created_at", T), ("updated_at", T))
DIR_UNITS = _schema(("id", L), ("erp_id", S), ("name", S), ("branch", S), ("active", B))
DIR_POSITIONS = _schema(
    ("id", L), ("erp_id", S), ("name", S), ("department_id", L), ("branch", S), ("created_at", T),
    ("updated_at", T),
)
AUTH_TOKENS = _schema(
    ("id", L), ("user_id", L), ("token", S), ("type", S), ("parent_token", S), ("revoked", B),
    ("consumed_at", T), ("expires_at", T), ("created_at", T), ("updated_at", T),
)
API_REQUESTS = _schema(
    ("seq", L), ("at", T), ("logged_at", T), ("kind", S), ("user_id", L), ("cookie_access", S),
    ("cookie_refresh", S), ("authorization", S), ("requires_manager", B), ("new_access", S),
    ("new_refresh", S), ("body", S),
)

HR_TABLES: dict[str, StructType] = {
    "hr_person": HR_PERSON,
    "hr_contract": HR_CONTRACT,
    "hr_assignment": HR_ASSIGNMENT,
    "hr_department": HR_DEPARTMENT,
    "hr_job_title": HR_JOB_TITLE,
    "hr_company": HR_COMPANY,
    "hr_branch": HR_BRANCH,
}

DIRECTORY_TABLES: dict[str, StructType] = {
    "dir_users": DIR_USERS,
    "dir_departments": DIR_DEPARTMENTS,
    "dir_positions": DIR_POSITIONS,
    "dir_units": DIR_UNITS,
}

SESSION_TABLES: dict[str, StructType] = {
    "auth_tokens": AUTH_TOKENS,
    "api_requests": API_REQUESTS,
    "day_requests": API_REQUESTS,
}

ALL_TABLES: dict[str, StructType] = {**HR_TABLES, **DIRECTORY_TABLES, **SESSION_TABLES}
