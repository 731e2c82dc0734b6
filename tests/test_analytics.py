"""Analytics on a few made-up lines with expected rows worked out by hand:
a repeated line, a missing quantity, an unknown product, a guest, an invalid
day and a month without sales."""

import datetime as dt

import pytest

from tierlake.plans import customers, quality, sales
from tierlake.tables import SCHEMAS


def _line(day, order, product, customer, item, quantity):
    return (day, None, order, product, customer, 1, item, quantity, "order_lines_2021.csv", dt.datetime(2021, 7, 1))


LINES = [
    _line("1/4/2021", "SO1", 1, 1, 1, 2),
    _line("1/4/2021", "SO1", 1, 1, 1, 2),
    _line("1/4/2021", "SO1", 2, 1, 2, None),
    _line("1/5/2021", "SO7", 2, 3, 1, 1),
    _line("2/1/2021", "SO2-S", 9, 2, 1, 1),
    _line("2/30/2021", "SO4", 1, 1, 1, 1),
    _line("3/2/2021", "SO5", 1, 1, 1, 1),
    _line("4/6/2021", "SO3", 2, None, 1, 3),
    _line("6/1/2021", "SO6", 2, 2, 1, 1),
]


@pytest.fixture(scope="module")
def tables(spark):
    person = "CustomerKey BIGINT, EducationLevel STRING, Occupation STRING, AnnualIncome STRING"
    people = [(1, "Bachelors", "Clerk", "$60,000"), (1, "Bachelors", "Clerk", "$60,000"), (2, "Bachelors", "Clerk", "$60,000")]
    return {
        "order_lines": spark.createDataFrame(LINES, SCHEMAS["order_lines"]),
        "product_catalog": spark.createDataFrame([(1, 10.0), (2, 5.0)], "ProductKey BIGINT, ProductPrice DOUBLE"),
        "shoppers": spark.createDataFrame(people, person),
    }


EXPECTED = {
    sales.month_over_month_growth: [
        (2021, 1, 45.0, None, None), (2021, 2, None, 45.0, None), (2021, 3, 10.0, None, None),
        (2021, 4, 15.0, 10.0, 0.5), (2021, 6, 5.0, None, None),
    ],
    sales.weekday_sales_profile: [(1, 4, 2, 5, 40.0, 2, 20.0), (2, 4, 4, 6, 35.0, 4, 8.75)],
    sales.split_shipment_share: [
        (2021, 1, 1, 2, 0, 0.0), (2021, 2, 1, 1, 1, 1.0), (2021, 3, 1, 1, 0, 0.0), (2021, 4, 1, 1, 0, 0.0), (2021, 6, 1, 1, 0, 0.0),
    ],
    sales.order_summary: [
        ("SO1", dt.date(2021, 1, 4), 1, 1, 3, 2, 4, 40.0),
        ("SO2-S", dt.date(2021, 2, 1), 2, 1, 1, 1, 1, 0.0),
        ("SO3", dt.date(2021, 4, 6), None, 1, 1, 1, 3, 15.0),
        ("SO4", None, 1, 1, 1, 1, 1, 10.0),
        ("SO5", dt.date(2021, 3, 2), 1, 1, 1, 1, 1, 10.0),
        ("SO6", dt.date(2021, 6, 1), 2, 1, 1, 1, 1, 5.0),
        ("SO7", dt.date(2021, 1, 5), 3, 1, 1, 1, 1, 5.0),
    ],
    customers.cohort_retention: [
        ("2021-01", 0, 2, 2, 1.0), ("2021-01", 2, 1, 2, 0.5), ("2021-02", 0, 1, 1, 1.0), ("2021-02", 4, 1, 1, 1.0),
    ],
    customers.demographic_revenue: [("Bachelors", "Clerk", 2, 5, 65.0)],
    customers.income_band_basket: [(60000, 2, 5, 1.4, 1.6)],
    quality.duplicate_lines_report: [("SO1", 1, 2, 1, True)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_on_made_up_lines(spark, tables, job):
    assert sorted(map(tuple, job(spark, tables).collect()), key=str) == EXPECTED[job]
