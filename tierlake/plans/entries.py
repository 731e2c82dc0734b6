"""Customers entered more than once under different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.linkage import link_records

DETAILS = (
    "Prefix", "BirthDate", "MaritalStatus", "Gender", "EmailAddress", "AnnualIncome", "TotalChildren", "EducationLevel",
    "Occupation", "HomeOwner",
)


def same_customers(entries: DataFrame, id_col: str) -> DataFrame:
    """``entries`` of customers with ``first``, the smallest id among those that
    are judged to be of the same person.  Names compare without case and outer
    spaces, and may differ by a letter."""
    tidy = lambda name: F.nullif(F.lower(F.trim(name)), F.lit(""))
    known = entries.withColumns({"first_name": tidy("FirstName"), "last_name": tidy("LastName")})
    columns = {"first_name": 1, "last_name": 1, **dict.fromkeys(DETAILS, 0)}
    # A birth date and the start of a name, or a name with the ends of the last one.
    blocks = [
        F.concat("BirthDate", F.lit("|"), F.left("first_name", F.lit(2))),
        F.concat("first_name", F.lit("|"), F.left("last_name", F.lit(1)), F.right("last_name", F.lit(2))),
    ]
    return link_records(known, id_col, columns, blocks).drop("first_name", "last_name")
