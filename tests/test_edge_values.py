"""Values at the edge: line ends in numbers, very large amounts, empty inputs, other writers, other time zones."""

import datetime as dt

from pyspark.sql import functions as F

from tessera import catalog
from tessera.plans import analytics, reports, silver
from tessera.plans.incremental import SalesAppend
from tessera.sources import feeds
from tessera.sources.sinks import TableStore

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
         "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def line(order, sales=10, product="P-1"):
    return (order, product, 1, 20150101, 20150102, 20150103, sales, 1, sales)


def test_carriage_return_in_a_number_is_rejected(spark):
    # Made-up feed: the second carriage return of line 2 belongs to its last field.
    rows = [("source_crm/sales_details_0.csv", 1, "h\r"),
            ("source_crm/sales_details_0.csv", 2, "A,P,1,20150101,20150101,20150101,10,1,10\r\r"),
            ("source_crm/sales_details_0.csv", 3, "B,P,1,20150101,20150101,20150101,10,1,10\r")]
    lines = feeds.classify_lines(spark.createDataFrame(rows, "file string, line_no long, line string"))
    assert [row["sls_ord_num"] for row in feeds.typed_rows(lines, "crm_sales_details").collect()] == ["B"]


def test_large_amounts_do_not_overflow(spark):
    sales = spark.createDataFrame([line("A", 300_000_000), line("B", 300_000_000), line("C", 2_000_000_000)], SALES)
    assert analytics.sales_amount_anomalies(sales).count() == 0


def test_totals_without_sales(spark):
    flat = spark.createDataFrame([], "category string, subcategory string, country string, gender string, "
                                     "customer_id long, sales_amount int, quantity int")
    assert [tuple(row) for row in reports.category_rollup(flat).collect()] == [("total", None, None, 0, 0, 0)]
    assert [tuple(row) for row in reports.country_gender_cube(flat).collect()] == [(None, None, True, True, 0, 0, 0)]


def test_store_sees_versions_of_other_writers(spark, scratch):
    first, second = TableStore(spark, scratch), TableStore(spark, scratch)
    first.write(spark.range(1), "gold", "t")
    second.write(spark.range(5), "gold", "t")
    assert first.read("gold", "t").count() == 5


def test_published_tables_are_found_by_name_and_by_a_later_session(spark, data_root, scratch):
    spark.conf.set(catalog.WAREHOUSE_SETTING, scratch)
    try:
        count = catalog.silver_categories(spark, f"{data_root}/sf0.001").count()
        catalog.silver_categories(spark, f"{data_root}/sf0.001")
        later = spark.newSession()
        assert later.table("silver.erp_px_cat_g1v2").count() == count == 37
        later.sql("DROP VIEW silver.erp_px_cat_g1v2")
        assert later.table(TableStore(later, scratch).register("silver", "erp_px_cat_g1v2")).count() == count
    finally:
        spark.conf.unset(catalog.WAREHOUSE_SETTING)


def test_load_time_is_now_unless_given(spark):
    raw = spark.createDataFrame([("A", dt.date(2016, 5, 1), "F")], "cid string, bdate date, gen string")
    now = silver.clean_demographics(raw).first()
    assert now["bdate"] == dt.date(2016, 5, 1) and now["dwh_create_date"].year >= 2024
    assert silver.clean_demographics(raw, dt.datetime(2015, 4, 1)).first()["bdate"] is None


def arrivals(spark, rows):
    return spark.createDataFrame([(*line(order), dt.datetime.fromisoformat(at)) for order, at in rows],
                                 SALES + ", received_at timestamp_ntz")


def test_rerun_of_days_with_a_gap_stores_nothing_twice(spark, scratch):
    sent = arrivals(spark, [("A", "2015-01-01 08:00:00"), ("B", "2015-01-02 08:00:00"),
                            ("B", "2015-01-03 08:00:00"), ("C", "2015-01-03 09:00:00")])
    table = SalesAppend(spark, scratch)
    table.append(sent)
    before = sorted(map(tuple, table.table().collect()))
    table.append(sent, [dt.date(2015, 1, 1), dt.date(2015, 1, 3)])
    assert sorted(map(tuple, table.table().collect())) == before and len(before) == 3


def test_first_arrival_does_not_depend_on_the_time_zone(spark, scratch):
    """In New York the clocks skip from 2:00 to 3:00 on this day."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = SalesAppend(spark, scratch)
        table.append(arrivals(spark, [("A", "2015-03-08 03:10:00"), ("A", "2015-03-08 02:30:00")]))
        assert table.table().select(F.col("received_at").cast("string")).first()[0] == "2015-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
