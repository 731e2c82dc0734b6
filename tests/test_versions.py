"""Histories built from extracts, and scores learned from earlier orders."""

import datetime as dt

import pytest

from tierlake.operators.versions import VersionHistory, versions
from tierlake.plans import propensity
from tierlake.tables import SCHEMAS

TIMES = [dt.datetime(2021, 1, 1), dt.datetime(2021, 7, 1), dt.datetime(2022, 1, 1, 12, 30)]
# Made-up customers: 1 changes and goes back, 2 misses an extract, 3 has a NULL
# and a repeated row, 4 comes last.
EXTRACTS = [
    [(1, "a"), (2, "x"), (3, None), (3, None)],
    [(1, "A"), (3, None)],
    [(1, "a"), (2, "x"), (3, None), (4, "")],
]
EXPECTED = {
    (1, "a", TIMES[0], TIMES[1]), (1, "A", TIMES[1], TIMES[2]), (1, "a", TIMES[2], None),
    (2, "x", TIMES[0], TIMES[1]), (2, "x", TIMES[2], None), (3, None, TIMES[0], None), (4, "", TIMES[2], None),
}


def rows(df):
    return sorted(map(tuple, df.select("key", "value", "valid_from", "valid_to").collect()), key=str)


def test_extracts_added_in_turn_or_at_once_give_the_same_versions(spark, scratch):
    history = VersionHistory(spark, scratch + "/history")
    for time, extract in zip(TIMES + TIMES[-1:], EXTRACTS + EXTRACTS[-1:]):
        history.add(spark.createDataFrame(extract, "key INT, value STRING"), time)
    assert rows(history.read()) == sorted(EXPECTED, key=str)
    with pytest.raises(ValueError, match="later"):
        history.add(spark.createDataFrame(EXTRACTS[0], "key INT, value STRING"), TIMES[0])
    together = [(*r, t) for t, extract in zip(TIMES, EXTRACTS) for r in extract]
    at_once = versions(spark.createDataFrame(together, "key INT, value STRING, taken TIMESTAMP_NTZ"), "taken")
    assert rows(at_once) == sorted(EXPECTED, key=str)


def lines(spark, orders):
    """Made-up order lines from (customer, day) pairs."""
    made = [(f"{d.month}/{d.day}/{d.year}", None, "SO1", 1, c, 1, 1, 1, "order_lines_2022.csv", dt.datetime(2023, 1, 1))
            for c, d in orders]
    return {"order_lines": spark.createDataFrame(made, SCHEMAS["order_lines"])}


def test_scores_follow_earlier_orders_only(spark):
    start = dt.date(2022, 1, 1)
    often = [(c, start + dt.timedelta(days=20 * n + c)) for c in range(10) for n in range(18)]
    once = [(c, start + dt.timedelta(days=c)) for c in range(10, 30)]
    last = [(99, dt.date(2022, 12, 31))]
    scored = {r.CustomerKey: r for r in propensity.purchase_propensity(spark, lines(spark, often + once + last)).collect()}
    assert set(scored) == set(range(30))
    assert min(scored[c].score for c in range(10)) > max(scored[c].score for c in range(10, 30))
    assert all(scored[c].bought == (c < 10) for c in range(30))
    more = [(c, dt.date(2022, 12, 1)) for c in range(10, 30)]
    again = propensity.purchase_propensity(spark, lines(spark, often + once + last + more)).collect()
    assert {r.CustomerKey: r.score for r in again} == {c: r.score for c, r in scored.items()}


def test_scores_without_history(spark):
    assert propensity.purchase_propensity(spark, lines(spark, [])).collect() == []
    two = lines(spark, [(1, dt.date(2022, 1, 1)), (2, dt.date(2022, 6, 1))])
    assert [tuple(r) for r in propensity.purchase_propensity(spark, two).collect()] == [(1, False, 0.5)]
