"""Account requests that depend on earlier ones, against loops that handle one request at a time, on made-up requests."""

import datetime as dt
import json
import random

import pytest
from staffgate.operators.directory import first_claims_win
from staffgate.sources.schemas import DIR_USERS

START = dt.datetime(2025, 12, 8)
KEYS = [("cpf_cnpj", "cpf_taken"), ("email", "email_taken"), ("username", "username_taken")]


def clashes_in_order(rows):
    taken, found = set(), {}
    for seq, *values in sorted(rows):
        held = [(i, value.lower().rstrip(" ")) for i, value in enumerate(values) if value is not None]
        clash = next((KEYS[i][1] for i, value in held if (i, value) in taken), None)
        found[seq] = clash
        if clash is None:
            taken.update(held)
    return found


def test_a_chain_of_a_thousand_clashes(spark):
    """Each request shares its tax id with the one before and its e-mail with the one after, so every other one is refused."""
    rows = [(n, f"c{n // 2}", f"e{(n + 1) // 2}", None) for n in range(1000)]
    found = first_claims_win(spark.createDataFrame(rows, "seq long, cpf_cnpj string, email string, username string"), KEYS)
    assert {row.seq: row.clash for row in found.collect()} == clashes_in_order(rows)


def norm(value):
    return None if value is None else value.lower().rstrip(" ")


class Loop:
    """The directory's rules, one request after the other."""

    def __init__(self, users):
        self.users = {user["id"]: dict(user) for user in users}
        self.next = max(self.users) + 1

    def active(self, account):
        return account in self.users and self.users[account]["is_active"] is True

    def holders(self, name, value, own=None):
        return [n for n, user in sorted(self.users.items()) if value is not None and norm(user[name]) == norm(value) and n != own and self.active(n)]

    def user_create(self, body, at):
        fresh, self.next = self.next, self.next + 1
        if any(body.get(name) is None for name in ("username", "email", "cpf_cnpj")):
            return "invalid", None
        for name in ("cpf_cnpj", "email"):
            if self.holders(name, body[name]):
                return name.split("_")[0] + "_taken", None
        if not body.get("hashed_password"):
            return "no_credential", None
        if any(norm(user["username"]) == norm(body["username"]) for user in self.users.values()):
            return "username_taken", None
        self.users[fresh] = {field.name: body.get(field.name) for field in DIR_USERS} | {
            "id": fresh, "is_active": body.get("is_active", True), "created_at": at, "updated_at": at,
        }
        return "created", fresh

    def user_patch(self, body, at):
        account = body.get("id")
        if not self.active(account):
            return "not_found", account
        user = self.users[account]
        for name in ("cpf_cnpj", "email"):
            if name in body and norm(body[name]) != norm(user[name]) and self.holders(name, body[name], account):
                return name.split("_")[0] + "_taken", account
        user.update({name: value for name, value in body.items() if name != "id"})
        return "applied", account

    def user_delete(self, body, at):
        if not self.active(body.get("id")):
            return "not_found", body.get("id")
        self.users[body["id"]]["is_active"] = False
        return "deleted", body["id"]

    def password_reset(self, body, at):
        found = [body["id"]] * self.active(body["id"]) if body.get("id") is not None else self.holders("email", body.get("email"))
        if not found:
            return "not_found", None
        self.users[found[0]]["hashed_password"] = body["hashed_password"]
        return "applied", found[0]


def made_up_batch(seed, size):
    rng = random.Random(seed)
    value = lambda kind, n: rng.choice([f"{kind}{rng.randrange(n)}", f"{kind.upper()}{rng.randrange(n)} ", None if rng.random() < 0.2 else f"{kind}0"])
    users = [{field.name: None for field in DIR_USERS} | {
        "id": n, "username": f"user{n}", "email": value("mail", 12), "cpf_cnpj": value("tax", 12), "hashed_password": "h", "is_active": rng.choice([True, True, True, False, None]),
        "created_at": START, "updated_at": START,
    } for n in range(1, 25)]
    requests, at = [], START
    for seq in rng.sample(range(10 * size), size):
        at += dt.timedelta(seconds=rng.choice([0, 1, 50]))
        kind = rng.choices(["user_create", "user_patch", "user_delete", "password_reset"], [4, 6, 2, 2])[0]
        target = rng.choice([None, *range(1, 27)])
        body = {"id": target}
        if kind == "user_create":
            body = {"username": rng.choice([f"new{rng.randrange(30)}", f"User{rng.randrange(30)}"]), "email": value("mail", 12), "cpf_cnpj": value("tax", 12),
                    "hashed_password": rng.choice(["h", "h", "h", ""]), "is_active": rng.random() < 0.9}
        elif kind == "user_patch":
            body |= {name: got for name, got in {"email": value("mail", 12), "cpf_cnpj": value("tax", 12), "unit": f"U{seq}"}.items() if rng.random() < 0.5}
        elif kind == "password_reset":
            body = rng.choice([body, {"email": value("mail", 12)}]) | {"hashed_password": f"new{seq}"}
        requests.append((seq, at, kind, json.dumps(body)))
    return users, requests
