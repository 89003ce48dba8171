"""Name search on built accounts, against comparing every term with every name."""

import datetime as dt
import itertools
import unicodedata

import pytest

from staffgate.operators import directory as D
from staffgate.sources.schemas import DIR_USERS

TERMS = ["ana", "ANA LIMA", "na li", "Lima", "a", " ", "ção", "cao", "josé", "Ana Lima 7", "nobody", "", "l_ma", "a%", "Souza  Ana"]


def folded(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def account(number, full_name, first_name, last_name, is_active=True):
    now = dt.datetime(2025, 12, 8)
    values = {
        "id": number, "username": f"u{number}", "full_name": full_name, "first_name": first_name, "last_name": last_name,
        "is_active": is_active, "hashed_password": "NOT_SET", "created_at": now, "updated_at": now,
    }
    return tuple(values.get(name) for name in DIR_USERS.names)


@pytest.fixture(scope="module")
def people():
    names = [(f"{a} {b}", a, b) for a, b in itertools.product(["Ana", "JOSÉ", "Mariana", "Conceição"], ["Lima", "Souza Ana", "Lima 7", "l_ma"])]
    names += [("Ana Lima", "Other", "Name"), (None, "Ana", None), (None, None, None), ("", None, "Assunção"), *names[:3]]
    return [account(n, *name, is_active=n % 7 != 3) for n, name in enumerate(names, 1)]


def expected(people):
    columns = [DIR_USERS.names.index(name) for name in D.NAME_FIELDS]
    is_active = DIR_USERS.names.index("is_active")
    return {
        (term, person[0]) for term, person in itertools.product(TERMS, people)
        if term and person[is_active] and any(person[c] is not None and folded(term) in folded(person[c]) for c in columns)
    }


def test_every_account_that_holds_a_term(spark, people):
    terms, users = spark.createDataFrame([(t,) for t in TERMS], "term string"), spark.createDataFrame(people, DIR_USERS)
    found = [(row.term, row.id) for row in D.name_matches(terms, users, "username").collect()]
    assert len(found) == len(set(found)) and set(found) == expected(people)


def test_only_names_that_hold_the_term_are_looked_at(spark):
    """All names share every three letters of every term, but each term stands in one name only."""
    names = [f"Ana Lima {a}{b}{a} {b}{a}{b}" for a, b in itertools.product("pqrstuvw", repeat=2)]
    users = spark.createDataFrame([account(n, name, None, None) for n, name in enumerate(names)], DIR_USERS)
    terms = spark.createDataFrame([(name[:12],) for name in names], "term string").distinct()
    assert D.name_hits(terms, D.named_accounts(users, "id")).count() == len(names)


def test_counts_of_matching_accounts(spark, people):
    terms, users = spark.createDataFrame([(t,) for t in TERMS], "term string"), spark.createDataFrame(people + people[:2], DIR_USERS)
    ids = {}
    for term, number in expected(people):
        ids.setdefault(term, []).append(number)
    found = {row.term: (row.id, row.accounts) for row in D.name_counts(terms, users).collect()}
    assert found == {term: (min(numbers), len(numbers)) for term, numbers in ids.items()}


def test_pieces_that_are_no_term_are_dropped_where_they_arise(spark):
    """A name has hundreds of pieces as long as some term; only the terms among them go on."""
    names = [f"Ana Lima {a}{b}{a} {b}{a}{b}" for a, b in itertools.product("pqrs", repeat=2)]
    users = spark.createDataFrame([account(n, name, name[:8], name[9:]) for n, name in enumerate(names)], DIR_USERS)
    terms = D.folded_terms(spark.createDataFrame([(name[k // 4 :],) for k, name in enumerate(names)], "term string"))
    found = D.name_pieces(D.named_accounts(users, "id"), terms, "id").collect()
    assert sorted((row.id, row._folded) for row in found) == [(k, name[k // 4 :].lower()) for k, name in enumerate(names)]
