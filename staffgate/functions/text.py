"""String rules: tax-id cleaning, name splitting, comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation of the directory's text keys: case-, accent- and trailing-space-insensitive.
DIRECTORY_COLLATION = "UNICODE_CI_AI_RTRIM"

# Characters removed anywhere from a tax id: the punctuation of CPF and CNPJ numbers.
TAX_ID_PUNCTUATION = "./-"
# Unicode White_Space at either end of a string.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_tax_id(c: str | Column) -> Column:
    """Drop every '.', '/' and '-', then strip Unicode white space at both ends.

    Inner spaces stay; NULL stays NULL and '' stays ''. Cleaning is idempotent.
    """
    return F.regexp_replace(F.translate(_col(c), TAX_ID_PUNCTUATION, ""), _EDGE_SPACE, "")


def first_name(c: str | Column) -> Column:
    """Text before the first U+0020 space, or the whole value when it has none."""
    return F.substring_index(_col(c), " ", 1)


def last_name(c: str | Column) -> Column:
    """Text after the first U+0020 space, or '' when there is none. Nothing is trimmed."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c))).otherwise(F.when(c.isNotNull(), F.lit("")))


def directory_key(c: str | Column) -> Column:
    """Comparison key of directory text: equal when equal ignoring case, accents and trailing spaces."""
    return F.collate(_col(c), DIRECTORY_COLLATION)


def as_text(c: str | Column) -> Column:
    """Value as text with NULL turned into ''. Numbers become their decimal text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def starts_with_non_space(c: str | Column) -> Column:
    """Non-NULL, non-empty, and the first character is not U+0020 (a tab passes)."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0) & (F.substring(c, 1, 1) != F.lit(" "))


def bearer_token(authorization: str | Column) -> Column:
    """Text after the first space of an authorization value whose first word is 'bearer' in any case."""
    a = _col(authorization)
    pos = F.instr(a, " ")
    is_bearer = (pos > 0) & (F.lower(F.substring_index(a, " ", 1)) == F.lit("bearer"))
    return F.when(is_bearer, a.substr(pos + 1, F.length(a)))
