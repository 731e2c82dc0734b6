"""Column functions against plain-Python versions on generated values."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierlake.functions import first_token, join_text, order_key, parse_amount, parse_mdy

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

digits = st.integers(min_value=0, max_value=99).map(str)
padded = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
years = st.sampled_from(["1997", "2000", "2016", "2022", "97", "20211", "0000"])
date_text = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.one_of(digits, padded), st.one_of(digits, padded), years),
    st.sampled_from(["2022-03-09", "N/A", "", " 3/9/2022", "3/9/2022 ", "3-9-2022", "1/1/1"]),
    st.text(alphabet="0123456789/ -", max_size=12),
)


def python_mdy(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), date_text), min_size=1, max_size=60))
def test_parse_mdy_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_mdy("d")).collect()]
    want = [python_mdy(v) for v in values]
    assert got == want


texts = st.one_of(st.none(), st.text(alphabet="aB -,é́ ", max_size=8))


@SETTINGS
@given(st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=40))
def test_text_functions_match_python(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = df.select(
        join_text("a", "b", "c").alias("j"), first_token("a", "-").alias("f1"),
        first_token("b", " ").alias("f2"), order_key("c").alias("k"),
    ).collect()
    for (a, b, c), r in zip(rows, out):
        assert r.j == " ".join(x for x in (a, b, c) if x is not None)
        assert r.f1 == (None if a is None else a.split("-")[0])
        assert r.f2 == (None if b is None else b.split(" ")[0])
        assert r.k == (None if c is None else c.strip(" ").upper())


amounts = st.one_of(
    st.integers(min_value=0, max_value=10**9).map(lambda n: f"${n:,}"),
    st.text(alphabet="$,0123456789 .k", max_size=10),
)


@SETTINGS
@given(st.lists(amounts, min_size=1, max_size=40))
def test_parse_amount_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    want = []
    for v in values:
        rest = v.replace("$", "").replace(",", "")
        want.append(int(rest) if re.fullmatch(r"[0-9]+", rest) and int(rest) < 2**63 else None)
    assert got == want
