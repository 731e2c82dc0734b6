"""Dates written as text, month first (``M/d/yyyy``), as the extracts carry them.

A value is a valid day when it has one or two digits of month, one or two
digits of day and four digits of year, and names a real calendar day.
``03/09/2022`` is 9 March 2022; ``2/30/2022``, ``13/1/2022``, ``2022-03-09``
and ``N/A`` are not days.  Lenient parsing gives NULL for those; strict
parsing fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first day pattern of the retail extracts.
MDY = "M/d/yyyy"
# Shape check run before parsing: the parser alone would accept years of more
# than four digits, and year 0, which the calendar does not have.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: str | Column) -> Column:
    """DATE of a ``M/d/yyyy`` text, NULL when it is not a valid day."""
    c = _col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, MDY)).cast("date")


def parse_mdy_strict(c: str | Column) -> Column:
    """DATE of a ``M/d/yyyy`` text; a non-NULL value that is not a valid day
    raises an error naming the value."""
    c = _col(c)
    day = parse_mdy(c)
    return (
        F.when(
            c.isNotNull() & day.isNull(),
            F.raise_error(F.concat(F.lit("not a M/d/yyyy day: "), c)),
        )
        .otherwise(day)
        .cast("date")
    )


def month_of(day: str | Column) -> Column:
    """Month number 1-12 of a DATE column."""
    return F.month(_col(day))


def year_of(day: str | Column) -> Column:
    """Calendar year of a DATE column."""
    return F.year(_col(day))


def to_stamp(c: str | Column) -> Column:
    """Midnight of a ``M/d/yyyy`` day as TIMESTAMP_NTZ (wall-clock time, so
    the stored value does not depend on the session time zone)."""
    return parse_mdy(c).cast("timestamp_ntz")
