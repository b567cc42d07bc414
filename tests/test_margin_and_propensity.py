"""Product margins by hand, values carried forward, and how well repeat orders are foreseen."""

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tessera import catalog
from tessera.operators.ordering import carried_forward
from tessera.plans import reports
from tessera.plans.propensity import purchase_propensity
from tessera.plans.silver import sales_rules
from tessera.sources.tables import read_table


def test_values_are_carried_through_groups_of_any_size(spark):
    draw, last, rows = random.Random(1), {}, []
    for n in range(3000):
        group = draw.choice(["hot"] * 8 + ["b", None, "d"])
        value = n if draw.random() < 0.01 else None
        last[group] = value if value is not None else last.get(group)
        rows.append((group, n, value, last[group]))
    df = spark.createDataFrame(rows, "g string, n int, v int, expected int")
    found = carried_forward(df.repartition(7), F.col("g"), [F.col("n")], F.col("v"), "carried")
    assert found.count() == 3000 and found.where("not carried <=> expected").isEmpty()


def test_margin_by_hand(spark):
    day = dt.date
    products = spark.createDataFrame([
        (1, "A ", day(2014, 1, 10), 5), (2, "a", day(2014, 1, 20), 7), (3, "A", day(2014, 1, 20), 8),  # tied starts: id 3 counts
        (4, "A", None, 100), (5, None, day(2014, 1, 1), 100), (6, "B", day(2014, 2, 1), -2)], "prd_id long, prd_key string, prd_start_dt date, prd_cost int")
    sales = spark.createDataFrame([
        ("a", day(2014, 1, 9), 50, 1), ("A", day(2014, 1, 10), 50, 2), ("A  ", day(2014, 1, 20), 60, -1), ("A", day(2014, 1, 20), 60, -1),
        ("A", day(2014, 1, 25), None, 3), ("A", day(2014, 1, 25), 9, None), ("A", day(2014, 3, 1), 10, 1), ("A", None, 10, 1), (None, day(2014, 3, 1), 10, 1),
        ("B", day(2014, 2, 28), 10, 3), ("C", day(2014, 2, 28), 10, 3)], "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    assert sorted(map(tuple, reports.report_product_margin(sales, products).collect())) == [
        ("A", day(2014, 1, 1), 170, 10 - 8 - 8, 176, 3), ("A", day(2014, 3, 1), 10, 8, 2, 0),
        ("B", day(2014, 2, 1), 10, -6, 16, 0), ("C", day(2014, 2, 1), 0, 0, 0, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_ranks_who_ordered(spark, data_root, scale):
    folder, as_of = f"{data_root}/{scale}", dt.date(2014, 7, 1)
    found = {row["customer_id"]: row["probability"] for row in catalog.customer_purchase_propensity(spark, folder, as_of).collect()}
    lines = sales_rules(read_table(spark, folder, "crm_sales_details")).where("sls_cust_id is not null and sls_order_dt is not null")
    assert {*found} == {row[0] for row in lines.where("sls_order_dt < '2014-07-01'").select("sls_cust_id").distinct().collect()}
    ordered = {row[0] for row in lines.where("sls_order_dt between '2014-07-01' and '2014-09-28'").select("sls_cust_id").distinct().collect()}
    yes, no = ([p for id, p in found.items() if (id in ordered) == is_in] for is_in in (True, False))
    pairs = sum((a > b) + (a == b) / 2 for a in random.Random(1).sample(yes, min(len(yes), 300)) for b in no) / min(len(yes), 300) / len(no)
    assert pairs >= 0.78 and abs(sum(found.values()) / len(found) - len(yes) / len(found)) < 0.05


def test_propensity_after_an_observed_write(spark, data_root, scratch):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).write.parquet(f"{scratch}/observed")
    found = catalog.customer_purchase_propensity(spark, f"{data_root}/sf0.001")
    assert found.where("probability between 0 and 1").count() == found.count() > 0


def test_propensity_uses_nothing_later_and_needs_no_history(spark):
    rows = [(1, dt.date(2014, 1, 1), 5), (2, dt.date(2014, 1, 2), None), (None, dt.date(2014, 1, 2), 5), (3, None, 5), (4, dt.date(2014, 6, 1), 5)]
    sales = spark.createDataFrame(rows, "sls_cust_id long, sls_order_dt date, sls_sales int")
    assert sorted(map(tuple, purchase_propensity(sales, dt.date(2014, 1, 3)).collect())) == [(1, 0.0), (2, 0.0)]
    assert purchase_propensity(sales).count() == 3 and purchase_propensity(sales.limit(0)).isEmpty()
