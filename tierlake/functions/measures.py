"""Arithmetic measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def multiply(a: str | Column, b: str | Column) -> Column:
    """``a * b`` in the operands' common type; NULL if either is NULL.  With
    ANSI mode on, an integer overflow fails the job instead of wrapping."""
    return _col(a) * _col(b)


def line_value(quantity: str | Column, price: str | Column) -> Column:
    """Value of a line: quantity times unit price, as DOUBLE; NULL when
    either is missing, so sums count only lines having both."""
    return _col(quantity).cast("double") * _col(price).cast("double")


def exact_value(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times price as DECIMAL with four places, so that sums are
    exact and independent of summation order; rankings and ties are decided
    on these sums rather than on floating-point ones."""
    return _col(quantity).cast("decimal(10,0)") * _col(price).cast("decimal(14,4)")
