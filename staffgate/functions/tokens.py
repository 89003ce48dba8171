"""HS256 token decoding and verification as Spark expressions, with no UDF.

A token ``header.payload.signature`` is split, each part is base64url-decoded
with ``try_to_binary`` and parsed into a VARIANT, so field types (a numeric
``exp``, a string ``sub``) can be checked per row. The HMAC-SHA256 signature
(RFC 2104) is two nested ``sha2`` calls over the key XOR-ed with the inner and
outer pads, which are computed once on the driver from the key.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgate.functions.timestamps import ntz

_BLOCK = 64
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_YEAR_1, _YEAR_9999_ENDS = -62_135_596_800, 253_402_300_799
_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def b64url_decode(part: Column) -> Column:
    """Bytes of an unpadded base64url string, or NULL when it is not one."""
    std = F.translate(part, "-_", "+/")
    pad = F.repeat(F.lit("="), F.pmod(F.lit(4) - F.length(part), F.lit(4)))
    return F.when(part.rlike("^[A-Za-z0-9_-]*$"), F.try_to_binary(F.concat(std, pad), F.lit("base64")))


def b64url_encode(raw: Column) -> Column:
    """Unpadded base64url text of bytes."""
    return F.regexp_replace(F.translate(F.base64(raw), "+/", "-_"), "=+$", "")


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256(message: Column, key: bytes) -> Column:
    """HMAC-SHA256 of ``message`` (binary) under ``key``, as binary."""
    ipad, opad = _pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256))


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (false for NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_type(v: Column, *names: str) -> Column:
    """True when a VARIANT value has one of the given type names (DECIMAL matches any precision)."""
    t = F.schema_of_variant(v)
    cond = t.isin(*[n for n in names if n != "DECIMAL"])
    if "DECIMAL" in names:
        cond = cond | t.startswith("DECIMAL")
    return F.coalesce(cond, F.lit(False))


def epoch_to_ntz(seconds: Column) -> Column:
    """UTC wall-clock timestamp (without zone) of epoch seconds, to the microsecond.

    Seconds outside the years 1 to 9999 give NULL.
    """
    possible = F.when(seconds.between(_YEAR_1, _YEAR_9999_ENDS), seconds)
    micros = (possible * F.lit(1_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def ntz_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds (with fraction) of a UTC timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts).cast("double") / F.lit(1_000_000.0)


def truncate_to_second(ts: Column) -> Column:
    """A timestamp without zone cut to whole seconds, independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1_000_000)), ts)


def decode(token: Column) -> Column:
    """Struct of a token's parts: ``parts`` count, ``header`` and ``payload`` VARIANTs (NULL when
    not base64url JSON), ``signing_input`` and ``signature`` text."""
    parts = F.split(token, r"\.", -1)
    header_text = F.try_element_at(parts, F.lit(1))
    payload_text = F.try_element_at(parts, F.lit(2))
    return F.struct(
        F.size(parts).alias("parts"),
        F.try_parse_json(b64url_decode(header_text).cast("string")).alias("header"),
        F.try_parse_json(b64url_decode(payload_text).cast("string")).alias("payload"),
        F.concat_ws(".", header_text, payload_text).alias("signing_input"),
        F.try_element_at(parts, F.lit(3)).alias("signature"),
    )


def claims(decoded: Column) -> dict[str, Column]:
    """``sub``, ``type``, ``exp`` of a decoded payload, and whether ``sub`` is a JSON string."""
    payload = F.when(is_object(decoded["payload"]), decoded["payload"])
    exp = F.try_variant_get(payload, "$.exp", "variant")
    exp_seconds = F.when(is_type(exp, *_NUMERIC, "DECIMAL"), F.try_variant_get(payload, "$.exp", "double"))
    return {
        "sub": F.try_variant_get(payload, "$.sub", "string"),
        "type": F.try_variant_get(payload, "$.type", "string"),
        "exp": epoch_to_ntz(exp_seconds),
        "sub_is_string": is_type(F.try_variant_get(payload, "$.sub", "variant"), "STRING"),
    }


def status(decoded: Column, key: bytes, now: Column) -> Column:
    """First failing label: malformed, bad_signature, expired, no_subject, else ok.

    ``now`` is the instant expiry is judged at (a timestamp without zone, UTC).
    """
    header, payload = decoded["header"], decoded["payload"]
    exp = F.try_variant_get(payload, "$.exp", "variant")
    exp_numeric = is_type(exp, *_NUMERIC, "DECIMAL")
    malformed = (decoded["parts"] != 3) | ~is_object(header) | ~is_object(payload) | (exp.isNotNull() & ~exp_numeric)
    alg = F.try_variant_get(header, "$.alg", "variant")
    alg_ok = is_type(alg, "STRING") & F.coalesce(F.try_variant_get(header, "$.alg", "string") == "HS256", F.lit(False))
    expected = b64url_encode(hmac_sha256(F.encode(decoded["signing_input"], "UTF-8"), key))
    signed = F.coalesce(decoded["signature"] == expected, F.lit(False))
    expired = exp.isNull() | (F.try_variant_get(payload, "$.exp", "double") < ntz_epoch_seconds(now))
    sub = F.try_variant_get(payload, "$.sub", "variant")
    no_subject = sub.isNull() | F.coalesce(F.is_variant_null(sub), F.lit(False))
    return (
        F.when(malformed, F.lit("malformed"))
        .when(~alg_ok | ~signed, F.lit("bad_signature"))
        .when(expired, F.lit("expired"))
        .when(no_subject, F.lit("no_subject"))
        .otherwise(F.lit("ok"))
    )


def verify(token: Column, key: bytes, now: Column | dt.datetime) -> dict[str, Column]:
    """Columns ``sub``, ``type``, ``exp`` and ``status`` for each token."""
    if isinstance(now, dt.datetime):
        now = ntz(now)
    d = decode(token)
    c = claims(d)
    return {"sub": c["sub"], "type": c["type"], "exp": c["exp"], "status": status(d, key, now)}
