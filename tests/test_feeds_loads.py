"""CSV feed parsing rules and the staged, audited layer loads."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import loads
from tessera.sources import feeds
from tessera.sources.sinks import TableStore

# Made-up feed lines for the test: CRLF endings, an upper-case header, a missing
# final newline, padded codes, empty fields, quotes kept as data and bad lines.
PRODUCT_LINES = [
    ("source_crm/PRD_INFO_000.csv", 1, "PRD_ID,PRD_KEY,PRD_NM,PRD_COST,PRD_LINE,PRD_START_DT,PRD_END_DT\r"),
    ("source_crm/PRD_INFO_000.csv", 2, "1,AA-BB-X1,Bike,10,R ,2011-07-01,\r"),
    ("source_crm/PRD_INFO_000.csv", 3, '2,AA-BB-X2,"Quoted",,,2011-07-01 10:30:00,2012-01-01\r'),
    ("source_crm/PRD_INFO_000.csv", 4, "3,AA-BB-X3,Too,many,fields,2011-07-01,,\r"),
    ("source_crm/PRD_INFO_000.csv", 5, "4,AA-BB-X4,Cost,N/A,R,2011-07-01,\r"),
    ("source_crm/PRD_INFO_000.csv", 6, "\r"),
    ("source_crm/PRD_INFO_000.csv", 7, "5,AA-BB-X5,Bad date,1,R,2011-02-30,\r"),
    ("source_crm/PRD_INFO_000.csv", 8, "6,AA-BB-X6," + "L" * 51 + ",1,R,2011-07-01,\r"),
    ("source_crm/PRD_INFO_000.csv", 9, "7,AA-BB-X7,Last,3,S,2011-07-01 23:59:59,"),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_product_feed_typed_scan_and_rejects(spark):
    lines = _lines(spark, PRODUCT_LINES)
    classified = feeds.classify_lines(lines)
    status = {r.line_no: r.status for r in classified.collect()}
    assert status == {1: "header", 2: "loaded", 3: "loaded", 4: "rejected", 5: "rejected",
                      6: "ignored", 7: "rejected", 8: "rejected", 9: "loaded"}
    rows = {r.line_no: r for r in feeds.scan_feed(lines, "crm_prd_info").collect()}
    assert rows[2].prd_line == "R " and rows[2].prd_end_dt is None
    assert rows[3].prd_nm == '"Quoted"' and rows[3].prd_cost is None
    assert str(rows[3].prd_start_dt) == "2011-07-01 10:30:00"
    assert rows[9].prd_line == "S"
    reasons = {r.line_no: r.reason for r in feeds.rejected_lines(classified).collect()}
    assert reasons[4].startswith("field count")
    assert "prd_cost" in reasons[5] and "prd_start_dt" in reasons[7] and "prd_nm" in reasons[8]


def test_integer_range_is_checked(spark):
    rows = [("x/cust_info.csv", 1, "h"),
            ("x/cust_info.csv", 2, "99999999999999999999,K,a,b,M,F,2020-01-01"),
            ("x/cust_info.csv", 3, "-5,K,a,b,M,F,2020-01-01")]
    status = {r.line_no: r.status for r in feeds.classify_lines(_lines(spark, rows)).collect()}
    assert status == {1: "header", 2: "rejected", 3: "loaded"}


def test_every_line_has_exactly_one_fate(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/feed_lines.parquet")
    classified = feeds.classify_lines(lines)
    assert classified.count() == lines.count()
    assert {r.status for r in classified.select("status").distinct().collect()} <= \
        {"header", "ignored", "loaded", "rejected"}


def test_refresh_is_repeatable_and_failures_keep_old_tables(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    lines = spark.read.parquet(f"{data_root}/odd/feed_lines.parquet")
    first = loads.warehouse_refresh(store, lines)
    assert [r.status for r in first] == ["ok"] * 15
    fact_before = store.read("gold", "fact_sales")
    version = store.current_version("gold", "fact_sales")
    with pytest.raises(loads.LoadError) as err:
        loads.warehouse_refresh(store, lines, strict_dates=True)
    statuses = {(r.layer, r.table_name): r.status for r in err.value.audit}
    assert statuses[("silver", "crm_sales_details")] == "failed"
    assert statuses[("silver", "erp_px_cat_g1v2")] == "skipped"
    assert store.current_version("gold", "fact_sales") == version
    assert store.read("silver", "crm_sales_details").count() > 0
    second = loads.warehouse_refresh(store, lines)
    assert [(r.layer, r.table_name, r.rows) for r in second] == \
        [(r.layer, r.table_name, r.rows) for r in first]
    fact_after = store.read("gold", "fact_sales")
    assert fact_after.exceptAll(fact_before).isEmpty() and fact_before.exceptAll(fact_after).isEmpty()
    log = loads.read_audit(store)
    layers = log.where("table_name is null").orderBy("run_at").collect()
    assert [(row.layer, row.status) for row in layers] == [("bronze", "ok"), ("silver", "ok"), ("gold", "ok"), ("bronze", "ok"), ("silver", "failed"),
                                                           ("bronze", "ok"), ("silver", "ok"), ("gold", "ok")]
    audit = log.where("table_name is not null")
    failed = audit.where(F.col("status") == "failed").collect()
    assert len(failed) == 1 and failed[0].table_name == "crm_sales_details" and failed[0].error
    assert audit.count() == 15 + 12 + 15


def test_gold_keys_agree_with_stored_dimensions(spark, data_root, scratch):
    store = TableStore(spark, scratch)
    bronze = {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet")
              for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                        "erp_loc_a101", "erp_px_cat_g1v2")}
    loads.load_silver(store, bronze=bronze)
    loads.load_gold(store)
    fact = store.read("gold", "fact_sales")
    dim = store.read("gold", "dim_customers")
    keys = [r.customer_key for r in dim.select("customer_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    dangling = fact.where(F.col("customer_key").isNotNull()).join(dim, "customer_key", "left_anti")
    assert dangling.count() == 0
    assert spark.table("fact_sales").count() == fact.count()


def test_feed_files_round_trip_with_exact_line_numbers(spark, data_root, scratch):
    import os
    rows = spark.read.parquet(f"{data_root}/odd/feed_lines.parquet").collect()
    files = {}
    for r in rows:
        files.setdefault(r.file, []).append((r.line_no, r.line))
    for name, lines in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write("\n".join(text for _, text in sorted(lines)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        got = feeds.read_feed_lines(spark, f"{scratch}/*/*.csv").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    prefix = len("file:" + scratch) + 1
    assert {(r.file[prefix:], r.line_no, r.line) for r in got} == \
        {(r.file, r.line_no, r.line) for r in rows}
    lines = spark.createDataFrame(rows)
    expected = feeds.scan_feed(lines, "crm_sales_details").drop("file", "line_no")
    typed = feeds.read_feed(spark, f"{scratch}/*/*.csv", "crm_sales_details")
    assert typed.exceptAll(expected).isEmpty() and expected.exceptAll(typed).isEmpty()


def test_reports_and_rebuild_after_product_merge(spark, data_root, scratch):
    from tessera.plans import incremental
    folder = f"{data_root}/odd"
    store = TableStore(spark, f"{scratch}/wh")
    bronze = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in loads.TABLE_ORDER}
    loads.load_silver(store, bronze=bronze)
    loads.load_gold(store)
    audit = loads.load_gold_reports(store)
    assert [r.table_name for r in audit] == loads.REPORT_TABLES
    assert spark.table("sales_flat").count() == store.read("gold", "fact_sales").count()
    before = store.read("gold", "dim_products").count()
    merged = incremental.merge_products(
        spark, f"{scratch}/merge", bronze["crm_prd_info"],
        spark.read.parquet(f"{folder}/prd_info_updates.parquet"))
    loads.rebuild_gold_with(store, {"crm_prd_info": merged})
    after = store.read("gold", "dim_products")
    assert after.count() >= before
    assert store.read("silver", "crm_prd_info").count() == merged.count()
