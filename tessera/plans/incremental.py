"""Keeping the stored warehouse up to date with later batches, instead of reloading it.

* customers: a batch's rows are added to the bronze table, and the newest
  version is chosen again for the ids in the batch only;
* products: the same for validity intervals, for the raw keys in the batch;
* sales: arriving lines are appended, unless a line equal in all nine raw columns
  arrived before (a resend);
* gold: dimensions are rebuilt when their silver tables changed. The fact gets
  the new lines, and is rebuilt only if surrogate keys have moved;
* reports, if they are kept current (see ``tessera.plans.kept_reports``).

Only rows that are new or have changed are written (see
``tessera.sources.sinks``). Tables and the record of applied batches are
committed together: a stopped run leaves nothing half done, the next run goes on
with the batches that are missing, and a batch applied again changes nothing.
The result equals a full reload over all rows seen.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import key_norm
from tessera.operators.history import earlier_first, latest_per_key
from tessera.plans import kept_reports, loads
from tessera.plans.silver import customer_rules, product_intervals, product_rules, sales_rules, stamp
from tessera.schemas import BRONZE, SALES_COLUMNS
from tessera.session import materialize
from tessera.sources.sinks import Change, TableStore, WriteResult

_CUSTOMER_RAW = [f.name for f in BRONZE["crm_cust_info"].fields]
_PRODUCT_RAW = [f.name for f in BRONZE["crm_prd_info"].fields]


def _changed(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows that ``stored`` doesn't have in the same form, load times aside."""
    compared = [name for name in stored.columns if name != "dwh_create_date"]
    known = stored.select(*(F.col(name).alias(f"_{name}") for name in compared))
    same = F.col(key) == F.col(f"_{key}")
    for name in compared:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return rows.join(known, same, "left_anti")


def _per_batch(rows: DataFrame, batch: str) -> dict:
    """Rows by batch: one small row per batch is collected."""
    return {row[0]: row[1] for row in rows.groupBy(batch).agg(F.count(F.lit(1))).collect()}


def _pending(store: TableStore, feed: str, read: dict) -> list:
    """The batches that aren't in the tables yet, in order."""
    applied = store.applied(feed)
    return [batch for batch in sorted(read) if str(batch) not in applied]


def _record(change: Change, feed: str, batches: list, read: dict, changed: dict, start: float) -> None:
    seconds = (time.monotonic() - start) / max(len(batches), 1)
    for batch in batches:
        change.applied(feed, str(batch), read[batch], changed.get(batch, 0), seconds)


# Customers ------------------------------------------------------------------

def newest_customers(rows: DataFrame) -> DataFrame:
    """Clean newest version per id of raw rows, with ``last_batch_no`` if they have it."""
    tags = ("last_batch_no",) if "last_batch_no" in rows.columns else ()
    # A resent row equal to a kept one must not move last_batch_no: the earliest batch is preferred.
    earliest = F.struct(F.lit(0), *(-F.coalesce(F.col(tag), F.lit(0)) for tag in tags)).alias("_earliest")
    known = rows.where(F.col("cst_id").isNotNull()).select(*_CUSTOMER_RAW, earliest, *tags)
    return customer_rules(latest_per_key(known, "cst_id", ["cst_create_date", *_CUSTOMER_RAW[1:6], "_earliest"]), tags)


def merge_customer_rows(change: Change, updates: DataFrame, as_of: dt.datetime | None = None) -> WriteResult:
    """Add customer rows, and store the ids whose newest version they change.

    The batch number is kept as ``last_batch_no`` where the stored tables have that column.
    """
    rows = updates.where(F.col("cst_id").isNotNull()).select(*_CUSTOMER_RAW, F.col("batch_no").cast("int").alias("last_batch_no"))
    added = change.written(change.append(rows, "bronze", "crm_cust_info"))
    known = change.read("bronze", "crm_cust_info").join(added.select("cst_id").distinct(), "cst_id", "left_semi")
    changed = _changed(newest_customers(known), change.read("silver", "crm_cust_info"), "cst_id")
    return change.upsert(stamp(changed, as_of), "silver", "crm_cust_info", "cst_id")


# Products -------------------------------------------------------------------

def merge_product_rows(change: Change, rows: DataFrame, as_of: dt.datetime | None = None) -> WriteResult:
    """Add product versions (with ``received_at``) that aren't known by id, and recompute the histories they belong to.

    Of rows sent several times under one id, the first counts. Only silver rows
    that this changes are stored.
    """
    first_sent = latest_per_key(
        rows.select(*_PRODUCT_RAW, earlier_first(F.col("received_at")).alias("_earliest")), "prd_id", ["_earliest"])
    fresh = first_sent.join(change.read("bronze", "crm_prd_info").select("prd_id"), "prd_id", "left_anti")
    added = change.written(change.append(fresh, "bronze", "crm_prd_info"))
    touched = added.select(key_norm(F.col("prd_key")).alias("_touched")).distinct()
    versions = change.read("bronze", "crm_prd_info").join(touched, key_norm(F.col("prd_key")) == F.col("_touched"), "left_semi")
    changed = _changed(product_rules(product_intervals(versions)), change.read("silver", "crm_prd_info"), "prd_id")
    return change.upsert(stamp(changed, as_of), "silver", "crm_prd_info", "prd_id")


# Either of them alone ---------------------------------------------------------

_MERGES = {loads.CUSTOMER_CHANGES: (merge_customer_rows, "cst_id"), loads.PRODUCT_CHANGES: (merge_product_rows, "prd_id")}


def apply_batches(change: Change, feed: str, updates: DataFrame, batches: list[int], read: dict[int, int],
                  as_of: dt.datetime | None = None) -> None:
    """Merge the given batches of ``updates``, ``read`` being their numbers of rows."""
    start, (merge, key) = time.monotonic(), _MERGES[feed]
    rows = updates.where(F.col("batch_no").isin(*batches))
    result = merge(change, rows, as_of)
    changed = {batches[0]: result.rows}
    if len(batches) > 1:
        # A changed row came from the last batch that has its key; rows changed along with it have none.
        source = rows.groupBy(key).agg(F.max("batch_no").alias("batch_no"))
        changed = _per_batch(change.written(result).select(key).join(source, key), "batch_no")
    _record(change, feed, batches, read, changed, start)


class _Merge:
    """One clean table of its own, kept up to date by batches."""

    feed: str
    table_name: str

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def clean(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def initialize(self, extract: DataFrame) -> None:
        """Start from a whole extract."""
        with self.store.change() as change:
            change.replace(extract, "bronze", self.table_name)
            change.replace(self.clean(change.read("bronze", self.table_name)), "silver", self.table_name)
            change.started(self.feed)

    def run(self, updates: DataFrame, per_batch: bool = False) -> list[int]:
        """Apply every batch not yet applied, one by one or all in one pass (same result); returns their numbers."""
        read = _per_batch(updates, "batch_no")
        pending = _pending(self.store, self.feed, read)
        for batches in [[batch] for batch in pending] if per_batch else [pending] if pending else []:
            with self.store.change() as change:
                apply_batches(change, self.feed, updates, batches, read)
        return pending

    def table(self) -> DataFrame:
        return self.store.read("silver", self.table_name)


class CustomerMerge(_Merge):
    """The clean customer table with the batch that each row came from (NULL for the initial extract)."""

    feed, table_name = loads.CUSTOMER_CHANGES, "crm_cust_info"

    def clean(self, rows: DataFrame) -> DataFrame:
        return newest_customers(rows)

    def initialize(self, extract: DataFrame) -> None:
        super().initialize(extract.select(*_CUSTOMER_RAW, F.lit(None).cast("int").alias("last_batch_no")))

    def apply_batch(self, batch: DataFrame, name: object) -> None:
        """Merge rows that come under a name of their own, such as a micro-batch, unless that name was applied before."""
        if str(name) not in self.store.applied("named"):
            with self.store.change() as change:
                merge_customer_rows(change, batch)
                change.applied("named", str(name), 0, 0, 0.0)


class ProductMerge(_Merge):
    """The clean product history, without load times."""

    feed, table_name = loads.PRODUCT_CHANGES, "crm_prd_info"

    def clean(self, rows: DataFrame) -> DataFrame:
        return product_rules(product_intervals(rows))

    def initialize(self, extract: DataFrame) -> None:
        super().initialize(extract.select(*_PRODUCT_RAW))


def _merged(merge: _Merge, extract: DataFrame, updates: DataFrame, per_batch: bool) -> DataFrame:
    if not merge.store.snapshot():
        merge.initialize(extract)
    merge.run(updates, per_batch=per_batch)
    return merge.table()


def merge_customers(spark: SparkSession, root: str, extract: DataFrame,
                    updates: DataFrame, per_batch: bool = False) -> DataFrame:
    """Initialise from ``extract`` (unless already done) and apply pending batches."""
    return _merged(CustomerMerge(spark, root), extract, updates, per_batch)


def merge_products(spark: SparkSession, root: str, extract: DataFrame,
                   updates: DataFrame, per_batch: bool = False) -> DataFrame:
    """Initialise from ``extract`` (unless already done) and apply pending batches."""
    return _merged(ProductMerge(spark, root), extract, updates, per_batch)


# Sales ----------------------------------------------------------------------

def line_key(cols: Iterable[str] = SALES_COLUMNS) -> Column:
    """Identity of a raw order line: a digest of all its columns, NULLs included."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def append_sales_lines(change: Change, arrivals: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Store the lines that haven't arrived before, raw with their arrival in bronze and clean in silver; returns the raw ones."""
    keyed = arrivals.select(*SALES_COLUMNS, "received_at", line_key().alias("line_key"), earlier_first(F.col("received_at")).alias("_earliest"))
    new = latest_per_key(keyed, "line_key", ["_earliest"]).drop("_earliest")
    if change.has("bronze", loads.SALES_ARRIVALS):
        new = new.join(change.read("bronze", loads.SALES_ARRIVALS).select("line_key"), "line_key", "left_anti")
    added = change.written(change.append(new.select(*SALES_COLUMNS, "received_at", "line_key"), "bronze", loads.SALES_ARRIVALS))
    change.append(stamp(sales_rules(added), as_of), "silver", "crm_sales_details")
    return added


def append_days(change: Change, arrivals: DataFrame, as_of: dt.datetime | None = None,
                again: bool = False) -> tuple[DataFrame, list[tuple[dt.date, int, int]]]:
    """Append the arrival days that aren't applied yet, or all of them ``again``.

    Returns the new raw lines, and day, lines read and lines appended for each.
    """
    start, rows = time.monotonic(), arrivals.withColumn("arrival_day", F.to_date("received_at"))
    read = _per_batch(rows, "arrival_day")
    days = sorted(read) if again else _pending(change.store, loads.SALES_ARRIVALS, read)
    if not days:
        return arrivals.limit(0), []
    added = append_sales_lines(change, rows.where(F.col("arrival_day").isin(*days)), as_of)
    appended = _per_batch(added.select(F.to_date("received_at").alias("arrival_day")), "arrival_day")
    _record(change, loads.SALES_ARRIVALS, days, read, appended, start)
    return added, [(day, read[day], appended.get(day, 0)) for day in days]


class SalesAppend:
    """Clean order lines appended per arrival day, resends dropped."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, TableStore(spark, root)

    def append(self, arrivals: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
        """Append the lines that first arrived on ``days`` (all days when None); days are to come in order.

        Returns one audit row per day: arrival_day, lines_read, lines_appended.
        Running a day again adds nothing.
        """
        rows = arrivals if days is None else arrivals.where(F.to_date("received_at").isin(*days))
        with self.store.change() as change:
            _, audit = append_days(change, rows, again=True)
        return self.spark.createDataFrame(audit, "arrival_day date, lines_read long, lines_appended long")

    def audit(self) -> DataFrame:
        """Every per-day audit row recorded by this table's runs."""
        return self.store.batches()

    def table(self) -> DataFrame:
        return sales_rules(self.store.read("bronze", loads.SALES_ARRIVALS), extra=("received_at",))


# The whole warehouse ----------------------------------------------------------

def _keys(change: Change, dimension: str) -> DataFrame:
    """Natural and surrogate key of each row of a stored dimension."""
    natural = {"dim_customers": F.col("customer_id"), "dim_products": key_norm(F.col("product_number"))}[dimension]
    return change.read("gold", dimension).select(natural.alias("natural_key"), dimension.replace("dim_", "")[:-1] + "_key")


def update_star(change: Change, new_lines: DataFrame | None) -> None:
    """Bring the stored star, and reports that are kept, up to date with the silver tables that ``change`` has written.

    ``new_lines`` are clean, with the time they were received.
    """
    moved = renewed = False
    for table, dimension, write in (("crm_cust_info", "dim_customers", loads.write_customer_dimension),
                                    ("crm_prd_info", "dim_products", loads.write_product_dimension)):
        if change.states["silver", table] != change.before["silver", table]:
            renewed, old = True, _keys(change, dimension)
            write(change)
            new = _keys(change, dimension)
            moved = moved or not (old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty())
    if moved:
        change.replace(loads.fact_from_stored_dimensions(change, change.read("silver", "crm_sales_details")), "gold", "fact_sales")
    elif new_lines is not None:
        rows = materialize(loads.fact_from_stored_dimensions(change, new_lines, ("received_at",)), "new-fact-rows")
        change.append(rows, "gold", "fact_sales")
        if kept_reports.are_kept(change) and not renewed:
            kept_reports.update_reports(change, rows.withColumn("arrival_day", F.to_date("received_at")))
    if renewed and kept_reports.are_kept(change):
        kept_reports.store_reports(change)


def update_warehouse(store: TableStore, customers: DataFrame | None = None, products: DataFrame | None = None,
                     arrivals: DataFrame | None = None, as_of: dt.datetime | None = None) -> list[str]:
    """Apply all pending batches of customer and product changes and all pending arrival days, in one commit.

    ``customers`` and ``products`` have a ``batch_no``, and a batch is their rows
    with one number; the batches of ``arrivals`` are days of ``received_at``.
    Order doesn't matter between batches that are applied together. Returns the
    feeds and names of those applied; ``store.batches()`` has a row for each.
    """
    done: list[str] = []
    with store.change() as change:
        for feed, updates in ((loads.CUSTOMER_CHANGES, customers), (loads.PRODUCT_CHANGES, products)):
            read = _per_batch(updates, "batch_no") if updates is not None else {}
            if batches := _pending(store, feed, read):
                apply_batches(change, feed, updates, batches, read, as_of)
                done += [f"{feed} {batch}" for batch in batches]
        lines = None
        if arrivals is not None:
            added, audit = append_days(change, arrivals, as_of)
            lines = sales_rules(added, extra=("received_at",)) if audit else None
            done += [f"{loads.SALES_ARRIVALS} {day}" for day, _, _ in audit]
        if done:
            update_star(change, lines)
    store.attach()
    return done
