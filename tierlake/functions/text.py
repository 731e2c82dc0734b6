"""Text expressions used by the curation and analytics jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_text(*cols: str | Column, sep: str = " ") -> Column:
    """Join the parts with ``sep``, skipping NULL parts but keeping empty
    strings; all parts NULL gives ''.  Never NULL."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def first_token(c: str | Column, sep: str) -> Column:
    """Text before the first ``sep``: the whole value when ``sep`` is absent,
    '' when the value starts with it.  No trimming; NULL stays NULL."""
    return F.substring_index(_col(c), sep, 1)


def rewrite(c: str | Column, pattern: str, replacement: str) -> Column:
    """Replace every match of the regular expression ``pattern``
    (case-sensitive, unanchored)."""
    return F.regexp_replace(_col(c), pattern, replacement)


def order_key(c: str | Column) -> Column:
    """Normalised order number: surrounding spaces removed, upper case.
    Lines of one order compare equal under it even when an extract wrote the
    number padded or in lower case."""
    return F.upper(F.trim(_col(c)))


def parse_amount(c: str | Column) -> Column:
    """Whole-number amount of a money text such as ``$60,000``: '$' and ','
    are removed and the rest must be digits, else NULL."""
    digits = F.regexp_replace(_col(c), r"[$,]", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))
