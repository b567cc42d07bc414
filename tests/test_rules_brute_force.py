"""Column rules against plain-Python statements of the same rules, on generated values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.dates import parse_compact_date
from tessera.functions.measures import repaired_amount, repaired_price


def expected_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    s = str(v)
    if not s.isdigit():
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def expected_measures(s, q, p):
    expected = None if q is None or p is None else q * abs(p)
    bad = s is None or s <= 0 or (expected is not None and s != expected)
    amount = expected if bad else s
    if p is None or p <= 0:
        price = None if s is None or q in (None, 0) else int(s / q)
    else:
        price = p
    return amount, price


compact = st.one_of(st.none(), st.just(0), st.integers(-99999999, 999999999),
                    st.builds(lambda y, m, d: y * 10000 + m * 100 + d,
                              st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)))
small = st.one_of(st.none(), st.integers(-50, 50))


@settings(max_examples=5, deadline=None)
@given(st.lists(compact, min_size=1, max_size=300))
def test_compact_dates_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = [r.d for r in df.select("i", parse_compact_date(F.col("v")).alias("d"))
           .orderBy("i").collect()]
    assert got == [expected_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(small, small, small), min_size=1, max_size=300))
def test_measure_repairs_match_python(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, s int, q int, p int")
    got = [(r.a, r.pr) for r in df.select(
        "i", repaired_amount(F.col("s"), F.col("q"), F.col("p")).alias("a"),
        repaired_price(F.col("s"), F.col("q"), F.col("p")).alias("pr")).orderBy("i").collect()]
    assert got == [expected_measures(*r) for r in rows]
