"""Case and accent folding for text search.

Folding lower-cases a string, replaces every Latin letter that carries diacritics
by its base letter and drops combining marks. The replacement table is built from
Unicode's canonical decompositions (a letter whose decomposition is one ASCII letter
plus combining marks) and applied with Spark's ``translate``.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_table() -> tuple[str, str]:
    accented, plain = [], []
    for ch in map(chr, range(0x80, sys.maxunicode + 1)):
        if not unicodedata.decomposition(ch) or ch != ch.lower():
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base = decomposed[0]
        if len(decomposed) > 1 and base.isascii() and base.isalpha() and all(
            unicodedata.combining(m) for m in decomposed[1:]
        ):
            accented.append(ch)
            plain.append(base.lower())
    return "".join(accented), "".join(plain)


ACCENTED, PLAIN = _fold_table()


def fold(c: Column) -> Column:
    """Lower-case ``c`` and strip diacritics, written as one letter or as combining marks."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, PLAIN), r"\p{M}+", "")
