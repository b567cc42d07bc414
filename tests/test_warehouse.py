"""The stored warehouse: joint commits, changes by key, later batches, names and the audit log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import catalog
from tessera.plans import incremental, loads
from tessera.sources.sinks import TableStore
from tessera.sources.tables import read_bronze, read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_tables_change_together_or_not_at_all(spark, scratch):
    store = TableStore(spark, scratch)
    with store.change() as change:
        change.replace(spark.range(3), "gold", "a")
        change.replace(spark.range(4), "gold", "b")
        assert store.snapshot() == {} and change.read("gold", "a").count() == 3
    with pytest.raises(ZeroDivisionError), store.change() as change:
        change.replace(spark.range(9), "gold", "a")
        change.applied("feed", "1", 9, 9, 0.0)
        raise ZeroDivisionError
    assert store.read("gold", "a").count() == 3 and store.read("gold", "b").count() == 4 and store.applied("feed") == set()


def test_changes_by_key_write_only_those_keys(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(1000).selectExpr("id", "id % 7 AS n"), "silver", "t")
    expected = {(id, id % 7) for id in range(1000)}
    for batch in range(12):
        ids = [*range(batch * 5, batch * 5 + 9), 2000 + batch]
        new = [(id, -batch) for id in ids] + [(ids[0], 99)]  # one key with two rows
        with store.change() as change:
            assert change.upsert(spark.createDataFrame(new, "id long, n long"), "silver", "t", "id").rows == 11
        expected = {row for row in expected if row[0] not in ids} | {*new}
    state = store.snapshot()["silver", "t"]
    assert len(state.folders) <= 10 and state.sizes[0] == 1000 and sum(state.sizes[1:]) < 140
    assert rows_of(store.read("silver", "t")) == sorted(expected, key=str)
    with store.change() as change:
        change.upsert(spark.range(400).selectExpr("id", "0L AS n"), "silver", "t", "id")
    assert len(store.snapshot()["silver", "t"].folders) == 1


def test_a_change_refuses_to_undo_another(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(3), "silver", "t")
    with pytest.raises(RuntimeError), store.change() as change:
        change.append(spark.range(1), "silver", "t")
        store.write(spark.range(5), "silver", "t")
    assert store.read("silver", "t").count() == 5


@pytest.fixture(scope="module")
def updated(spark, data_root, tmp_path_factory):
    """A warehouse that got its later batches in several runs, one of which was stopped."""
    folder = f"{data_root}/odd"
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    loads.store_bronze(store, read_bronze(spark, folder))
    loads.load_silver(store)
    loads.load_gold(store)
    feeds = [read_table(spark, folder, name) for name in ("cust_info_updates", "prd_info_updates", "sales_arrivals")]
    early = [feeds[0].where("batch_no <= 3"), feeds[1].where("batch_no <= 5"), feeds[2].where("received_at < '2015-01-20'")]
    incremental.update_warehouse(store, arrivals=early[2])
    before = store.snapshot()
    broken = early[0].withColumn("cst_key", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        incremental.update_warehouse(store, arrivals=feeds[2], products=early[1], customers=broken)
    assert store.snapshot() == before
    incremental.update_warehouse(store, *early)
    incremental.update_warehouse(store, *feeds)
    return store, feeds


def test_updates_equal_a_full_reload(spark, data_root, updated, scratch):
    store, feeds = updated
    again = TableStore(spark, scratch)
    bronze = read_bronze(spark, f"{data_root}/odd")
    bronze["crm_cust_info"] = store.read("bronze", "crm_cust_info")
    bronze["crm_prd_info"] = store.read("bronze", "crm_prd_info")
    bronze["crm_sales_details"] = bronze["crm_sales_details"].unionAll(feeds[2].drop("received_at").distinct())
    loads.load_silver(again, bronze=bronze)
    loads.load_gold(again)
    for table in loads.GOLD_TABLES:
        assert rows_of(store.read("gold", table)) == rows_of(again.read("gold", table))


def test_every_batch_is_recorded_once_and_not_applied_again(updated):
    store, feeds = updated
    batches = [(row["feed"], row["batch"]) for row in store.batches().collect()]
    expected = {(loads.CUSTOMER_CHANGES, str(row[0])) for row in feeds[0].select("batch_no").distinct().collect()}
    expected |= {(loads.PRODUCT_CHANGES, str(row[0])) for row in feeds[1].select("batch_no").distinct().collect()}
    expected |= {(loads.SALES_ARRIVALS, str(row[0])) for row in feeds[2].select(F.to_date("received_at")).distinct().collect()}
    assert len(batches) == len({*batches}) and {*batches} == expected
    before = store.snapshot()
    assert incremental.update_warehouse(store, *feeds) == [] and store.snapshot() == before


def test_new_sales_alone_are_appended_to_the_fact(spark, data_root, updated):
    store, feeds = updated
    before, late = store.snapshot(), feeds[2].limit(3).withColumn("received_at", F.lit(dt.datetime(2015, 5, 1)).cast("timestamp_ntz"))
    incremental.update_warehouse(store, arrivals=late.withColumn("sls_ord_num", F.lit("MADE-UP")))  # made up for the test
    after = store.snapshot()
    assert {place for place in after if after[place] != before[place]} == \
        {("bronze", "sales_arrivals"), ("silver", "crm_sales_details"), ("gold", "fact_sales")}
    assert after["gold", "fact_sales"].folders[:-1] == before["gold", "fact_sales"].folders


def test_catalog_names_fifteen_tables_also_empty_ones(spark, data_root, scratch):
    bronze = read_bronze(spark, f"{data_root}/odd")
    bronze["erp_loc_a101"] = bronze["erp_loc_a101"].limit(0)
    store = TableStore(spark, scratch)
    loads.store_bronze(store, bronze)
    loads.load_silver(store)
    loads.load_gold(store)
    for layer, table in loads.WAREHOUSE_TABLES:
        spark.sql(f"DROP VIEW {layer}.{table}")
    later = spark.newSession()
    TableStore(later, scratch).attach()
    found = {(row["schema_name"], row["table_name"]): row for row in loads.published_tables(later).collect()}
    assert {*found} == {*loads.WAREHOUSE_TABLES}
    assert found["silver", "erp_loc_a101"]["row_count"] == 0 and found["silver", "erp_loc_a101"]["column_names"] == ["cid", "cntry", "dwh_create_date"]
    for name, rows in bronze.items():
        assert found["bronze", name]["row_count"] == rows.count() and found["bronze", name]["column_names"] == rows.columns


def test_audit_spans_layers_and_keeps_errors(spark, data_root, scratch):
    spark.conf.set(catalog.WAREHOUSE_SETTING, scratch)
    try:
        log = {(row["layer"], row["table_name"]): row for row in catalog.load_audit(spark, f"{data_root}/odd").collect()}
    finally:
        spark.conf.unset(catalog.WAREHOUSE_SETTING)
    assert {*log} == {*loads.WAREHOUSE_TABLES, ("bronze", None), ("silver", None), ("gold", None)}
    for layer in ("bronze", "silver", "gold"):
        tables = [row for (of, name), row in log.items() if of == layer and name]
        assert log[layer, None]["row_count"] == sum(row["row_count"] for row in tables)
        assert log[layer, None]["seconds"] >= sum(row["seconds"] for row in tables) >= 0
    store, lines = TableStore(spark, scratch), read_table(spark, f"{data_root}/odd", "feed_lines")
    fault = "no such line " * 300
    with pytest.raises(loads.LoadError):
        loads.load_bronze(store, lines.withColumn("line", F.raise_error(F.lit(fault)).cast("string")), run="broken")
    failed = {row["table_name"]: row for row in loads.read_audit(store, "broken").collect()}
    assert failed[None]["status"] == "failed" and fault in failed[None]["error"] and failed["crm_cust_info"]["status"] == "skipped"
