"""Employment classification edge cases on small built rows (names and ids are made up)."""

import datetime as dt

from staffgate.functions.text import clean_tax_id
from staffgate.operators.roster import classify_employment

PERSON = "person_id long, tax_id string, full_name string, blocked string, person_class int, state_id string"
CONTRACT = ("contract_id long, person_id long, end_at timestamp_ntz, company_id long, branch_id long, "
            "registration_number string, started_at timestamp_ntz")
OPEN = dt.datetime(1899, 12, 30)
START = dt.datetime(2020, 1, 1)


def classify(spark, people, contracts):
    person = spark.createDataFrame(people, PERSON)
    contract = spark.createDataFrame(contracts, CONTRACT)
    company = spark.createDataFrame(
        [(1, "AAA", "Alpha"), (21, "ZZZ", "Closed")], "company_id long, company_abbr string, company_name string"
    )
    return {r["person_id"]: r["label"] for r in classify_employment(person, contract, company).collect()}


def test_three_valued_rules(spark):
    people = [
        (1, "111", "Ana Lima", "N", 1, None),  # open contract, staff
        (2, "222", "Bia Souza", None, 1, None),  # NULL blocked fails both
        (3, "333", "Caio Reis", "S", 1, None),  # blocked
        (4, "444", "Davi Melo", "N", None, None),  # NULL class fails both
        (5, " 555", "Eva Dias", "N", 1, None),  # leading space fails the staff test
        (6, "\t666", "Fabio Paz", "N", 1, None),  # a tab passes
        (7, "777", "Gil Rosa", "N", 21, None),  # terminated class, ended after the cut-off
        (8, "888", "Hugo Sa", "N", 21, None),  # terminated class, NULL end
        (9, "999", "Ivo Luz", "N", 21, None),  # terminated class, still open
        (10, "1010", "Joao Vaz", "N", 1, None),  # unknown company
        (11, "1111", "Lia Mar", "N", 1, None),  # excluded company
        (12, "1212", "", "N", 1, None),  # empty name
    ]
    contracts = [
        (101, 1, OPEN, 1, 0, "R1", START),
        (102, 2, OPEN, 1, 0, "R2", START),
        (103, 3, OPEN, 1, 0, "R3", START),
        (104, 4, OPEN, 1, 0, "R4", START),
        (105, 5, OPEN, 1, 0, "R5", START),
        (106, 6, OPEN, 1, 0, "R6", START),
        (107, 7, dt.datetime(2025, 12, 2), 1, 0, "R7", START),
        (108, 8, None, 1, 0, "R8", START),
        (109, 9, dt.datetime(1900, 1, 1), 1, 0, "R9", START),
        (110, 10, OPEN, 99, 0, "R10", START),
        (111, 11, OPEN, 21, 0, "R11", START),
        (112, 12, OPEN, 1, 0, "R12", START),
    ]
    assert classify(spark, people, contracts) == {
        1: "active", 2: "neither", 3: "neither", 4: "neither", 5: "neither", 6: "active", 7: "leaver",
        8: "neither", 9: "active", 10: "neither", 11: "neither", 12: "neither",
    }


def test_latest_rows_decide(spark):
    # The newest registration hides an older unblocked one; the highest contract id wins.
    people = [
        (1, "123", "Old Reg", "N", 1, None),
        (2, "123", "New Reg", "S", 1, None),
        (3, "456", "Ana Lima", "N", 21, None),
    ]
    contracts = [
        (10, 1, OPEN, 1, 0, "R", START), (20, 2, OPEN, 1, 0, "R", START),
        (30, 3, OPEN, 1, 0, "R", START), (31, 3, dt.datetime(2026, 3, 1), 1, 0, "R", START),
    ]
    assert classify(spark, people, contracts) == {2: "neither", 3: "leaver"}


def test_tax_id_cleaning(spark):
    values = ["123.456.789-00", " 12.345.678/0001-95\t", " 123 456 ", "", None]
    df = spark.createDataFrame([(v,) for v in values], "t string").select(clean_tax_id("t").alias("c"))
    assert [r["c"] for r in df.collect()] == ["12345678900", "12345678000195", "123 456", "", None]
