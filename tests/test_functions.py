"""Column rules on small hand-made rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.dates import compact_date_class, parse_compact_date, whole_years
from tessera.functions.measures import repaired_amount, repaired_price

# (amount, quantity, price) -> (repaired amount, repaired price)
MEASURE_CASES = [
    ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)),
    ((-5, 2, 10), (20, 10)), ((25, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)),
    ((30, 2, -10), (20, 15)), ((7, 2, None), (7, 3)), ((-7, 2, None), (None, -3)),
    ((20, 2, 0), (0, 10)), ((None, 2, -10), (20, None)), ((None, 2, None), (None, None)),
    ((20, 0, None), (20, None)), ((20, None, 10), (20, 10)), ((20, 0, 10), (0, 10)),
    ((20, -2, 10), (-20, 10)),
]


def test_measure_repairs_read_raw_values(spark):
    rows = [(i, *case) for i, (case, _) in enumerate(MEASURE_CASES)]
    df = spark.createDataFrame(rows, "i int, s int, q int, p int")
    out = df.select("i", repaired_amount(F.col("s"), F.col("q"), F.col("p")).alias("a"),
                    repaired_price(F.col("s"), F.col("q"), F.col("p")).alias("pr")) \
        .orderBy("i").collect()
    assert [(r.a, r.pr) for r in out] == [exp for _, exp in MEASURE_CASES]


def _one_col(spark, values, rule, type_name="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")
    return [r.o for r in df.select("i", rule(F.col("v")).alias("o")).orderBy("i").collect()]


def test_trim_keeps_tabs_and_non_breaking_spaces(spark):
    assert _one_col(spark, [" Ana ", None, "Bo\t", " Cy "], text.trim_spaces) == \
        ["Ana", None, "Bo\t", " Cy"]


def test_code_decoding(spark):
    assert _one_col(spark, [" m", "S", "Married", "", None], text.marital_status) == \
        ["MARRIED", "SINGLE", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert _one_col(spark, ["f ", "M", "Female", None], text.crm_gender) == \
        ["FEMALE", "MALE", "UNKNOWN", "UNKNOWN"]
    assert _one_col(spark, ["R ", "s", "X", None, "t"], text.product_line) == \
        ["Road", "Other Sales", "Unknown", "Unknown", "Touring"]
    assert _one_col(spark, [" female ", "M", "", None, "MALE", "X"], text.erp_gender) == \
        ["Female", "Male", "n/a", "n/a", "Male", "n/a"]


def test_country_standardisation(spark):
    values = ["DE", " USA", "  ", None, " france ", "de", "US", "France"]
    assert _one_col(spark, values, text.country) == \
        ["Germany", "United States", "n/a", "n/a", "france", "Germany", "United States", "France"]


def test_key_prefix_and_separators(spark):
    assert _one_col(spark, ["NASK1", "NASNASK1", "KNAS1", "nasK1", None],
                    lambda c: text.strip_prefix(c, "NAS")) == ["K1", "NASK1", "KNAS1", "K1", None]
    assert _one_col(spark, ["K-0-1", None], lambda c: text.remove_chars(c, "-")) == ["K01", None]


def test_compact_dates(spark):
    values = [20110105, 0, 5489, 201101050, None, 20230230, -2011010, 20240229]
    assert _one_col(spark, values, parse_compact_date, "int") == \
        [dt.date(2011, 1, 5), None, None, None, None, None, None, dt.date(2024, 2, 29)]
    assert _one_col(spark, values, compact_date_class, "int") == \
        ["valid", "zero", "bad_length", "bad_length", "null", "impossible", "impossible", "valid"]


def test_compact_dates_are_worked_out_without_text(spark, capsys):
    spark.createDataFrame([(20110105,)], "v int").select(parse_compact_date(F.col("v")).alias("d")).explain()
    plan = capsys.readouterr().out
    assert "make_date" in plan and "as string" not in plan and "gettimestamp" not in plan


def test_strict_compact_dates_raise(spark):
    import pytest
    df = spark.createDataFrame([(20230230,)], "v int")
    with pytest.raises(Exception):
        df.select(parse_compact_date(F.col("v"), strict=True)).collect()


def test_whole_years(spark):
    df = spark.createDataFrame([(dt.date(1990, 1, 1),), (dt.date(1990, 1, 2),), (dt.date(2000, 2, 29),)],
                               "b date")
    out = [r.a for r in df.select(whole_years(F.col("b"), F.lit(dt.date(2015, 1, 1))).alias("a"))
           .collect()]
    assert out == [25, 24, 14]


def test_conform_checks_types_and_width(spark):
    import pytest
    from pyspark.sql import types as T

    from tessera.operators.cleanse import conform
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    ok = spark.createDataFrame([("12", "x"), (None, None)], "a string, b string")
    assert [tuple(r) for r in conform(ok, schema).collect()] == [(12, "x"), (None, None)]
    with pytest.raises(Exception):
        conform(spark.createDataFrame([("1x", "y")], "a string, b string"), schema).collect()
    with pytest.raises(Exception):
        conform(spark.createDataFrame([("1", "y" * 51)], "a string, b string"), schema).collect()
