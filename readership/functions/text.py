"""Text rules: SQL LIKE patterns and identifier prefixes.

LIKE is used rather than substring tests because the rules are written as patterns in
which ``_`` stands for any single character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER_RUN = "[A-Za-z]+"


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def first_letter_run(s: str | Column) -> Column:
    """The first maximal run of ASCII letters, case kept; NULL when there is none."""
    return F.regexp_substr(_c(s), F.lit(LETTER_RUN))


def like_rules(value: str | Column, rules: list[tuple[str, str]], otherwise: str | Column) -> Column:
    """The label of the first ``(pattern, label)`` whose LIKE pattern matches, else ``otherwise``."""
    v = _c(value)
    out = _c(otherwise) if isinstance(otherwise, Column) else F.col(otherwise)
    for pattern, label in reversed(rules):
        out = F.when(v.like(pattern), F.lit(label)).otherwise(out)
    return out


def count_matching(items: str | Column, field: str, pattern: str) -> Column:
    """Number of array elements whose nested ``field`` is non-NULL and LIKE ``pattern``.

    A NULL or empty array counts 0; elements with a NULL path add nothing.
    """
    path = field.split(".")

    def pick(x: Column) -> Column:
        for p in path:
            x = x.getField(p)
        return x

    matched = F.filter(_c(items), lambda x: F.coalesce(pick(x).like(pattern), F.lit(False)))
    return F.coalesce(F.size(matched), F.lit(0)).cast("bigint")
