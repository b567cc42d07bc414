"""Incremental merges equal a full reload, are idempotent and resumable."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import incremental, silver


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_customer_merge_per_batch_equals_one_pass_and_full_reload(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    extract = spark.read.parquet(f"{folder}/crm_cust_info.parquet")
    updates = spark.read.parquet(f"{folder}/cust_info_updates.parquet")
    few = updates.where(F.col("batch_no") <= 4)
    per_batch = incremental.merge_customers(spark, f"{scratch}/a", extract, few, per_batch=True)
    one_pass = incremental.merge_customers(spark, f"{scratch}/b", extract, few, per_batch=False)
    _same(per_batch, one_pass)
    union = extract.unionByName(few.drop("batch_no", "received_at"))
    full = silver.clean_customers(union).drop("dwh_create_date")
    _same(per_batch.drop("last_batch_no"), full)


def test_customer_merge_rerun_is_noop_and_resumes(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    extract = spark.read.parquet(f"{folder}/crm_cust_info.parquet")
    updates = spark.read.parquet(f"{folder}/cust_info_updates.parquet")
    merge = incremental.CustomerMerge(spark, scratch)
    merge.initialize(extract)
    assert merge.run(updates.where(F.col("batch_no") <= 2)) == [1, 2]
    before = merge.table()
    before = spark.createDataFrame(before.collect(), before.schema)
    merge.apply_batch(updates.where(F.col("batch_no") == 2), 2)
    _same(merge.table(), before)
    assert merge.run(updates.where(F.col("batch_no") <= 3)) == [3]


def test_product_merge_equals_full_reload(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    extract = spark.read.parquet(f"{folder}/crm_prd_info.parquet")
    updates = spark.read.parquet(f"{folder}/prd_info_updates.parquet")
    merged = incremental.merge_products(spark, scratch, extract, updates, per_batch=True)
    first = updates.groupBy("prd_id").agg(F.min("received_at").alias("received_at"))
    distinct_updates = updates.join(first, ["prd_id", "received_at"]).dropDuplicates(["prd_id"]) \
        .drop("batch_no", "received_at").join(extract.select("prd_id"), "prd_id", "left_anti")
    full = silver.clean_products(extract.unionByName(distinct_updates)).drop("dwh_create_date")
    _same(merged, full)


def test_sales_append_day_rerun_adds_nothing(spark, data_root, scratch):
    arrivals = spark.read.parquet(f"{data_root}/odd/sales_arrivals.parquet")
    store = incremental.SalesAppend(spark, scratch)
    days = sorted(r[0] for r in arrivals.select(F.to_date("received_at")).distinct().collect())
    for d in days[:3]:
        store.append(arrivals, [d])
    after_three = store.table().count()
    audit = store.append(arrivals, [days[1]]).collect()
    assert store.table().count() == after_three
    assert audit[0].lines_read >= audit[0].lines_appended
    store.append(arrivals)
    final = store.table()
    tuples = arrivals.drop("received_at").distinct().count()
    assert final.count() == tuples


def test_sales_append_keeps_earliest_arrival(spark, scratch):
    row = ("SO1", "P-1", 1, 20150101, 20150105, 20150110, 10, 1, 10)
    rows = [row + (dt.datetime(2015, 1, 3, 9),), row + (dt.datetime(2015, 1, 2, 8),),
            row + (dt.datetime(2015, 1, 2, 8),)]
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id long, "
                                     "sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
                                     "sls_sales int, sls_quantity int, sls_price int, "
                                     "received_at timestamp_ntz")
    store = incremental.SalesAppend(spark, scratch)
    store.append(df)
    out = store.table().collect()
    assert len(out) == 1 and out[0].received_at == dt.datetime(2015, 1, 2, 8)
