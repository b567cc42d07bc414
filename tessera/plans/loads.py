"""Layer loads: raw feed lines -> bronze -> silver -> gold, with an audit trail.

Each load writes its tables through a ``TableStore`` (new version, commit on
success) and returns one audit row per table: layer, table, status, rows,
rejected lines, seconds and error text.  A failing table stops its layer:
its previous version stays readable, later tables are marked skipped, and
the error is raised after the audit is complete.

The stored audit log also has a row for each layer, without a table name, that
spans everything the layer did: for bronze, reading and splitting the feed text
as well.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import gold, kept_reports, reports, silver
from tessera.schemas import TABLE_ORDER
from tessera.session import materialize
from tessera.sources import feeds
from tessera.sources.sinks import Change, TableStore

AUDIT_SCHEMA = ("layer string, table_name string, status string, rows long, rejected long, "
                "seconds double, error string")
GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


@dataclass
class AuditRow:
    layer: str
    table_name: str | None
    status: str
    rows: int | None = None
    rejected: int = 0
    seconds: float = 0.0
    error: str | None = None


class LoadError(RuntimeError):
    """A step of a layer failed; ``audit`` holds the rows of the whole layer's tables."""

    def __init__(self, message: str, audit: list[AuditRow]):
        super().__init__(message)
        self.audit = audit


def audit_frame(spark: SparkSession, rows: list[AuditRow]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(r).values()) for r in rows], AUDIT_SCHEMA)


def record_audit(store: TableStore, rows: list[AuditRow], run: str | None = None) -> None:
    """Append audit rows, with the run they belong to and its time, to the store's audit table."""
    if rows:
        audit_frame(store.spark, rows).withColumn("run_at", F.localtimestamp()) \
            .withColumn("run", F.lit(run).cast("string")) \
            .coalesce(1).write.mode("append").parquet(f"{store.root}/_audit")


def read_audit(store: TableStore, run: str | None = None) -> DataFrame:
    """Every audit row recorded under the store, or those of one run."""
    log = store.spark.read.schema(f"{AUDIT_SCHEMA}, run_at timestamp_ntz, run string").parquet(f"{store.root}/_audit")
    return log.where(F.col("run") == run) if run else log


def _run_layer(layer: str, steps: list[tuple[str, Callable[[], tuple[int, int]]]],
               store: TableStore, run: str | None = None,
               prepare: Callable[[], None] | None = None) -> list[AuditRow]:
    """Run (table, step) pairs in order; a step returns (rows, rejected).

    ``prepare`` runs before them and counts towards the layer's time.  The
    audit rows of the tables and of the layer are recorded in the store, also
    when something fails (before the error is raised).
    """
    audit: list[AuditRow] = []
    failure: Exception | None = None
    layer_start = time.monotonic()

    def text(exc: Exception) -> str:
        return f"{type(exc).__name__}: {exc}"

    if prepare is not None:
        try:
            prepare()
        except Exception as exc:
            failure = exc
    for table, step in steps:
        if failure is not None:
            audit.append(AuditRow(layer, table, "skipped"))
            continue
        start = time.monotonic()
        try:
            rows, rejected = step()
            audit.append(AuditRow(layer, table, "ok", rows, rejected, time.monotonic() - start))
        except Exception as exc:
            failure = exc
            audit.append(AuditRow(layer, table, "failed", None, 0, time.monotonic() - start, text(exc)))
    whole = AuditRow(layer, None, "failed" if failure else "ok", sum(row.rows or 0 for row in audit),
                     sum(row.rejected for row in audit), time.monotonic() - layer_start, text(failure) if failure else None)
    record_audit(store, [*audit, whole], run)
    if failure is not None:
        raise LoadError(f"{layer} load failed: {failure}", audit) from failure
    return audit


#: Feeds of later changes, which ``tessera.plans.incremental`` applies to the loaded tables.
CUSTOMER_CHANGES, PRODUCT_CHANGES, SALES_ARRIVALS = "customer_changes", "product_changes", "sales_arrivals"


def start_afresh(change: Change) -> None:
    """Note that full extracts replace the tables, so that no later batch counts as applied."""
    for feed in (CUSTOMER_CHANGES, PRODUCT_CHANGES, SALES_ARRIVALS):
        change.started(feed)
    change.drop("bronze", SALES_ARRIVALS)


def load_bronze(store: TableStore, feed_lines: DataFrame, run: str | None = None) -> list[AuditRow]:
    """Parse the six CSV feeds into typed bronze tables; bad lines are quarantined.

    Lines are classified once and staged in one folder per target table
    (no shuffle), so each bronze table reads only its own lines.  Rejected lines go to
    ``bronze/rejected_lines`` with file, line number and reason.
    """
    staged: dict[str, DataFrame] = {}
    rejected: dict[str, int] = {}

    def stage():
        classified = materialize(feeds.classify_lines(feed_lines), "feed-lines",
                                 partition_by=["table_name"])
        with store.change() as change:
            change.replace(feeds.rejected_lines(classified), "bronze", "rejected_lines")
            start_afresh(change)
        rejected.update({r["table_name"]: r["n"] for r in
                         feeds.rejected_lines(classified).groupBy("table_name")
                         .agg(F.count(F.lit(1)).alias("n")).collect()})
        staged["lines"] = classified

    def step(table: str):
        def load():
            result = store.write(feeds.typed_rows(staged["lines"], table), "bronze", table)
            return result.rows, int(rejected.get(table, 0))
        return load

    return _run_layer("bronze", [(t, step(t)) for t in TABLE_ORDER], store, run, prepare=stage)


def store_bronze(store: TableStore, extracts: dict[str, DataFrame]) -> None:
    """Store typed source extracts as the bronze tables, all at once."""
    with store.change() as change:
        for table, rows in extracts.items():
            change.replace(rows, "bronze", table)
        start_afresh(change)


def load_silver(store: TableStore, as_of: dt.datetime | None = None,
                strict_dates: bool = False,
                bronze: dict[str, DataFrame] | None = None, run: str | None = None) -> list[AuditRow]:
    """Rebuild the six silver tables from the current bronze tables.

    ``strict_dates`` makes an impossible compact sales date fail the load
    instead of becoming NULL.  ``bronze`` supplies the bronze tables directly
    instead of reading them from the store.
    """
    def step(table: str):
        def load():
            raw = bronze[table] if bronze is not None else store.read("bronze", table)
            if table == "crm_sales_details" and strict_dates:
                clean = silver.stamp(silver.sales_rules(raw, strict=True), as_of)
            else:
                clean = silver.CLEANERS[table](raw, as_of)
            return store.write(clean, "silver", table).rows, 0
        return load

    return _run_layer("silver", [(t, step(t)) for t in TABLE_ORDER], store, run)


def write_customer_dimension(change: Change) -> int:
    """Write the customer dimension from the silver tables as ``change`` sees them; returns its number of rows."""
    df = gold.dim_customers(*(change.read("silver", t) for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")))
    return change.replace(df, "gold", "dim_customers").rows


def write_product_dimension(change: Change) -> int:
    """The same for the product dimension."""
    df = gold.dim_products(*(change.read("silver", t) for t in ("crm_prd_info", "erp_px_cat_g1v2")))
    return change.replace(df, "gold", "dim_products").rows


def fact_from_stored_dimensions(change: Change, sales: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of clean order lines, with the keys that the written dimensions gave."""
    return gold.fact_sales(sales, change.read("gold", "dim_products"), change.read("gold", "dim_customers"), extra)


def load_gold(store: TableStore, run: str | None = None) -> list[AuditRow]:
    """Build the star from one silver snapshot: dimensions first, then the fact.

    The fact takes its surrogate keys from the written dimensions, and the
    three tables are committed together, so stored keys always agree.  All
    stored tables are then named ``layer.table``; the gold tables are also
    temporary views under their own names.
    """
    change = Change(store)

    def fact():
        df = fact_from_stored_dimensions(change, change.read("silver", "crm_sales_details"))
        rows = change.replace(df, "gold", "fact_sales").rows
        kept_reports.stop_keeping(change)
        change.commit()
        return rows, 0

    try:
        audit = _run_layer("gold", [("dim_customers", lambda: (write_customer_dimension(change), 0)),
                                    ("dim_products", lambda: (write_product_dimension(change), 0)), ("fact_sales", fact)], store, run)
    finally:
        change.ended = True
    store.attach()
    for table in GOLD_TABLES:
        store.publish("gold", table, table)
    return audit


def new_run() -> str:
    """A name for one run of the warehouse in the audit log."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def warehouse_refresh(store: TableStore, feed_lines: DataFrame,
                      as_of: dt.datetime | None = None,
                      strict_dates: bool = False, run: str | None = None) -> list[AuditRow]:
    """Bronze, then silver, then gold; a layer starts only after the previous succeeded."""
    run = run or new_run()
    audit = load_bronze(store, feed_lines, run)
    try:
        audit += load_silver(store, as_of, strict_dates, run=run)
    except LoadError as exc:
        raise LoadError(str(exc), audit + exc.audit) from exc
    try:
        audit += load_gold(store, run)
    except LoadError as exc:
        raise LoadError(str(exc), audit + exc.audit) from exc
    return audit


WAREHOUSE_TABLES = ([("bronze", t) for t in TABLE_ORDER] + [("silver", t) for t in TABLE_ORDER]
                    + [("gold", t) for t in GOLD_TABLES])


def clean_up_between_refreshes(store: TableStore, bronze: dict[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    """Refresh silver and gold three times while a reader holds the first version, and clean up before and after it ends.

    One row per table with its versions on disk at each point, the rows that
    the reader got and those that the table has in the end.
    """
    tables = [place for place in WAREHOUSE_TABLES if place[0] != "bronze"]

    def refresh() -> None:
        load_silver(store, as_of, bronze=bronze)
        load_gold(store)

    def versions() -> list[int]:
        return [len(store.versions(*table)) for table in tables]

    def rows(read: Callable[[str, str], DataFrame]) -> list[int]:
        # The checksum makes Spark read every column to the end; a bare count would only look at file footers.
        read_to_end = [F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("*")).alias("checksum")]
        return [read(*table).agg(*read_to_end).first()["rows"] for table in tables]

    refresh()
    with store.reading() as reader:
        refresh()
        refresh()
        before = versions()
        store.clean_up()
        while_read, reader_rows = versions(), rows(reader.read)
    store.clean_up()
    found = zip(tables, before, while_read, versions(), reader_rows, rows(lambda layer, table: store.spark.table(f"{layer}.{table}")))
    return store.spark.createDataFrame(
        [(*table, *numbers) for table, *numbers in found],
        "layer string, table_name string, versions_before int, versions_while_read int, versions_after int, reader_rows long, row_count long")


def published_tables(session: SparkSession) -> DataFrame:
    """What a session finds under the warehouse's names: schema, table, columns in order and number of rows."""
    found = None
    for layer, table in WAREHOUSE_TABLES:
        named = session.table(f"{layer}.{table}")
        row = named.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("schema_name"), F.lit(table).alias("table_name"),
            F.array(*(F.lit(name) for name in named.columns)).alias("column_names"), "row_count")
        found = row if found is None else found.unionAll(row)
    return found


def rerun_after_failure(store: TableStore, feed_lines: DataFrame,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Show that a failed refresh leaves readable tables and a rerun repairs them.

    Runs a clean refresh, then one whose silver sales can't be loaded, because
    their bronze table was replaced by one without the amount.  Checks that
    every table is still readable, reruns the normal refresh and compares
    each table with the clean run.  Returns one row per table.
    """
    spark = store.spark
    warehouse_refresh(store, feed_lines, as_of)
    clean = store.snapshot()
    statuses = {(row.layer, row.table_name): row.status for row in load_bronze(store, feed_lines)}
    store.write(store.read("bronze", "crm_sales_details").drop("sls_sales"), "bronze", "crm_sales_details")
    try:
        load_silver(store, as_of)
    except LoadError as exc:
        statuses |= {(row.layer, row.table_name): row.status for row in exc.audit}
    readable = {}
    for key in WAREHOUSE_TABLES:
        try:
            store.read(*key).limit(1).collect()
            readable[key] = True
        except Exception:
            readable[key] = False
    warehouse_refresh(store, feed_lines, as_of)
    out = []
    for layer, table in WAREHOUSE_TABLES:
        now = store.read(layer, table)
        before = spark.sql(store.statement(layer, table, clean[layer, table]))
        same = now.exceptAll(before).isEmpty() and before.exceptAll(now).isEmpty()
        out.append((layer, table, statuses.get((layer, table), "not run"),
                    readable[(layer, table)], now.count(), same))
    return spark.createDataFrame(
        out, "layer string, table_name string, status_in_failed_run string, "
             "readable_during_failure boolean, rows_after_rerun long, same_as_clean_run boolean")


REPORT_TABLES = ["sales_flat", "report_sales_monthly", "report_customers"]


def load_gold_reports(store: TableStore) -> list[AuditRow]:
    """Store the flat sales table and the two reports in the gold layer.

    They are built from the stored gold tables of the same run, so their keys
    and attributes agree with the star, and are published as views under
    their own names.
    """
    def star():
        return (store.read("gold", "fact_sales"), store.read("gold", "dim_customers"),
                store.read("gold", "dim_products"))

    def flat():
        fact, customers, products = star()
        return store.write(gold.sales_flat(fact, customers, products), "gold", "sales_flat").rows, 0

    def monthly():
        fact, _, _ = star()
        return store.write(reports.report_sales_monthly(fact), "gold",
                           "report_sales_monthly").rows, 0

    def per_customer():
        fact, customers, _ = star()
        return store.write(reports.report_customers(customers, fact), "gold",
                           "report_customers").rows, 0

    audit = _run_layer("gold", [("sales_flat", flat), ("report_sales_monthly", monthly),
                                ("report_customers", per_customer)], store)
    for table in REPORT_TABLES:
        store.publish("gold", table, table)
    return audit


def rebuild_gold_with(store: TableStore, silver_tables: dict[str, DataFrame],
                      as_of: dt.datetime | None = None) -> list[AuditRow]:
    """Replace some silver tables (for example after a merge) and rebuild gold.

    ``silver_tables`` maps bronze names to clean tables without the load
    time; they are stamped, stored as new silver versions, and the star is
    rebuilt from the resulting silver snapshot.
    """
    def step(table: str):
        return lambda: (store.write(silver.stamp(silver_tables[table], as_of), "silver",
                                    table).rows, 0)
    audit = _run_layer("silver", [(t, step(t)) for t in TABLE_ORDER if t in silver_tables], store)
    return audit + load_gold(store)
