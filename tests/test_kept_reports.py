"""Stored reports kept current day by day equal reports built anew."""

from pyspark.sql import functions as F

from tessera.plans import incremental, kept_reports, loads, reports
from tessera.sources.sinks import TableStore
from tessera.sources.tables import read_bronze, read_table


def same(left, right):
    return left.columns == right.columns and left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_reports_follow_each_day(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    store = TableStore(spark, scratch)
    loads.store_bronze(store, read_bronze(spark, folder))
    loads.load_silver(store)
    loads.load_gold(store)
    with store.change() as change:
        kept_reports.store_reports(change)

    def check():
        fact, customers = store.read("gold", "fact_sales"), store.read("gold", "dim_customers")
        assert same(store.read("gold", "report_sales_monthly"), reports.report_sales_monthly(fact))
        assert same(store.read("gold", "report_customers"), reports.report_customers(customers, fact))

    arrivals = read_table(spark, folder, "sales_arrivals")
    days = [row[0] for row in arrivals.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).collect()]
    for until in (days[0], days[1], days[30]):
        incremental.update_warehouse(store, arrivals=arrivals.where(F.to_date("received_at") <= until))
        check()
    before = store.snapshot()
    assert incremental.update_warehouse(store, arrivals=arrivals.where(F.to_date("received_at") <= days[30])) == []
    assert store.snapshot() == before  # a day again changes nothing
    incremental.update_warehouse(store, customers=read_table(spark, folder, "cust_info_updates"), arrivals=arrivals)
    check()  # surrogate keys have moved
    loads.load_gold(store)
    assert ("gold", kept_reports.COUNTED) not in store.snapshot()
