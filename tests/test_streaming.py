"""Streaming jobs on small made-up arrivals: restarts, replays and alerts."""

import datetime as dt


from tessera.streaming import alerts
from tessera.streaming.common import file_stream, run_available
from tessera.streaming.sales import SalesStream, first_arrivals, not_stored

SCHEMA = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, "
          "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int, "
          "received_at timestamp_ntz")


def _rows():
    # Made-up order lines for the test: a resend in a later slice, an exact repeat
    # inside one slice, an unparsable order date and a late line.
    a = ("SO1", "P-1", 1, 20150101, 20150105, 20150110, 10, 1, 10)
    b = ("SO2", "P-2", 2, 20150102, 20150106, 20150111, None, 2, 5)
    c = ("SO3", "P-1", None, 20150231, 0, None, 7, 1, 7)
    d = ("SO4", "P-3", 3, 20141101, 20141105, 20141110, 30, 3, 10)
    return [
        [a + (dt.datetime(2015, 1, 2, 1),), b + (dt.datetime(2015, 1, 2, 2),),
         b + (dt.datetime(2015, 1, 2, 3),)],
        [a + (dt.datetime(2015, 1, 9, 1),), c + (dt.datetime(2015, 1, 9, 2),),
         d + (dt.datetime(2015, 1, 9, 3),)],
    ]


def test_sales_stream_restart_and_resends(spark, scratch):
    landing = f"{scratch}/landing"
    stream = SalesStream(spark, f"{scratch}/out")
    for slice_rows in _rows():
        spark.createDataFrame(slice_rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream.run(file_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema))
    silver = stream.silver().collect()
    assert len(silver) == 4
    b = [r for r in silver if r.sls_ord_num == "SO2"][0]
    assert b.received_at == dt.datetime(2015, 1, 2, 2) and b.sls_sales == 10
    daily = {r.arrival_day: r for r in stream.daily_arrivals().collect()}
    assert daily[dt.date(2015, 1, 2)].lines_received == 3
    assert daily[dt.date(2015, 1, 2)].new_lines == 2
    assert daily[dt.date(2015, 1, 9)].resent_lines == 1
    monthly = {r.month: r for r in stream.monthly_revenue().collect()}
    assert monthly[None].line_count == 1
    assert monthly[dt.date(2015, 1, 1)].total_amount == 20


def test_replayed_epoch_stores_each_line_once(spark, scratch):
    stream = SalesStream(spark, scratch)
    batch = spark.createDataFrame(_rows()[0], SCHEMA)
    stream.process(batch, 0)
    # A crash after the append but before the epoch was recorded replays it.
    stream.process(batch, 0, force=True)
    assert stream.silver().count() == 2
    assert stream.daily_arrivals().collect()[0].lines_received == 3


def test_late_line_alerts(spark, scratch):
    landing = f"{scratch}/landing"
    for slice_rows in _rows():
        spark.createDataFrame(slice_rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    src = file_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema)
    run_available(alerts.to_parquet_sink(alerts.late_lines(src), f"{scratch}/late",
                                         f"{scratch}/ck"))
    late = spark.read.parquet(f"{scratch}/late").collect()
    assert sorted((r.sls_ord_num, r.delay_days) for r in late) == [("SO1", 8), ("SO4", 69)]


def test_copies_in_a_batch_are_dropped_without_a_sort(spark, capsys):
    # Made-up lines: one arrives twice, one of NULLs twice at once, one differs in its price.
    early, late = dt.datetime(2015, 1, 1, 8), dt.datetime(2015, 1, 2, 8)
    line, gaps = ("SO1", "A", 1, 20141230, 20150102, 0, 10, 2, 5), ("SO1", None, None, None, None, None, None, None, None)
    rows = spark.createDataFrame([(*line, late), (*line, early), (*gaps, late), (*gaps, late), (*line[:-1], 6, late)], SCHEMA)
    found = first_arrivals(rows)
    found.explain()
    assert "Sort" not in capsys.readouterr().out
    assert {tuple(row) for row in found.collect()} == {(*line, early), (*gaps, late), (*line[:-1], 6, late)} and found.count() == 3


def test_stored_lines_are_found_by_the_bytes_of_their_keys(spark):
    # Made-up keys; one is stored twice.
    lines = spark.createDataFrame([("00ff", 1), ("ab01", 2), ("ab02", 3)], "line_key string, n int")
    stored = spark.createDataFrame([("ab01", 1.5), ("ab01", 2.5), ("cd03", 3.5)], "line_key string, x double")
    found = not_stored(lines, stored)
    assert found.columns == ["line_key", "n"] and sorted(map(tuple, found.collect())) == [("00ff", 1), ("ab02", 3)]
    assert "unhex(line_key" in found._jdf.queryExecution().optimizedPlan().toString()
