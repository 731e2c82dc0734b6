"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation on the executors."""

from tierlake.functions.dates import (
    MDY,
    month_of,
    parse_mdy,
    parse_mdy_strict,
    to_stamp,
    year_of,
)
from tierlake.functions.measures import exact_value, line_value, multiply
from tierlake.functions.text import (
    first_token,
    join_text,
    order_key,
    parse_amount,
    rewrite,
)

__all__ = [
    "MDY",
    "exact_value",
    "first_token",
    "join_text",
    "line_value",
    "month_of",
    "multiply",
    "order_key",
    "parse_amount",
    "parse_mdy",
    "parse_mdy_strict",
    "rewrite",
    "to_stamp",
    "year_of",
]
