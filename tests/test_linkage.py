"""Record linkage.  All people are made up."""

from pyspark.sql import functions as F

from tierlake.operators.linkage import groups_of
from tierlake.plans.entries import DETAILS, same_customers


def test_groups_follow_chains(spark):
    pairs = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (8, 9)], "u INT, v INT")
    assert {r.id: r["first"] for r in groups_of(pairs).collect()} == {5: 2, 4: 2, 3: 2, 2: 2, 9: 8, 8: 8}
    assert groups_of(pairs.limit(0)).collect() == []


def test_misspelt_entries_are_found(spark):
    people = [(f"Name{i % 40:02}", f"Family{i * 7919 % 997:03}", f"{i % 12 + 1}/{i % 28 + 1}/{1950 + i % 50}", str(i % 5)) for i in range(400)]
    rows = [(i, *p) for i, p in enumerate(people)] + [(1000 + i, f" {f.upper()}", s[0] + s[2:], None if i % 2 else b, j) for i, (f, s, b, j) in enumerate(people[:30])]
    table = spark.createDataFrame(rows, "id INT, FirstName STRING, LastName STRING, BirthDate STRING, Occupation STRING")
    table = table.withColumns({c: F.lit(None).cast("string") for c in DETAILS if c not in table.columns})
    found = {r.id: r["first"] for r in same_customers(table, "id").collect()}
    assert len(found) == 430
    assert sum(found[1000 + i] == found[i] for i in range(30)) >= 27
    assert len({found[i] for i in range(400)}) >= 396
