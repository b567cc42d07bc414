"""The stored sales reports, kept current as order lines arrive.

Amounts and quantities grow by what new lines add. Distinct orders and
customers can't be added up, so the combinations of month, order and customer
that are in the reports are stored beside them, and only new ones count. The
fact itself isn't read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import month_start
from tessera.plans import reports
from tessera.sources.sinks import Change

MONTHLY, PER_CUSTOMER = "report_sales_monthly", "report_customers"
#: What the reports count, and the months that each arrival day changed. Both go when the reports are stored by other means.
COUNTED, DAILY = "counted_orders", "report_sales_monthly_by_day"
_MEASURES = ("total_amount", "total_quantity", "order_count", "customer_count")


def _combinations(fact: DataFrame) -> DataFrame:
    return fact.select(month_start(F.col("order_date")).alias("month"), "order_number", "customer_key").distinct()


def store_reports(change: Change) -> None:
    """Build both reports from the stored star, and begin to keep them current."""
    fact = change.read("gold", "fact_sales")
    change.replace(reports.report_sales_monthly(fact), "gold", MONTHLY)
    change.replace(reports.report_customers(change.read("gold", "dim_customers"), fact), "gold", PER_CUSTOMER)
    change.replace(_combinations(fact), "gold", COUNTED)


def are_kept(change: Change) -> bool:
    return change.has("gold", COUNTED)


def stop_keeping(change: Change) -> None:
    """The star or a report is replaced, so that what was counted no longer fits."""
    change.drop("gold", COUNTED)
    change.drop("gold", DAILY)


def _newly_counted(new: DataFrame, counted: DataFrame, group: str, member: str) -> DataFrame:
    """Members of a group that it didn't have before, with the first day of each."""
    first = new.where(F.col(member).isNotNull()).groupBy(group, member).agg(F.min("arrival_day").alias("arrival_day"))

    def same(left: DataFrame, right: DataFrame) -> Column:
        return left[group].eqNullSafe(right[group]) & (left[member] == right[member])

    # Cut down to the few that arrived, so that what was counted isn't shuffled.
    arrived = first.select(group, member)
    known = counted.select(group, member).join(arrived, same(counted, arrived), "left_semi")
    return first.join(known, same(first, known), "left_anti")


def _sum(column: str) -> Column:
    return F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0)).alias(column)


def update_reports(change: Change, new: DataFrame) -> None:
    """Add ``new`` fact rows, which have an ``arrival_day``, to both reports.

    The rows may be of several days. What the monthly report held after each is
    added to the table ``report_sales_monthly_by_day``.
    """
    new, counted = new.withColumn("month", month_start(F.col("order_date"))), change.read("gold", COUNTED)
    none, one = F.lit(0), F.lit(1)
    parts = [
        change.read("gold", MONTHLY).select(F.lit(None).cast("date").alias("arrival_day"), "month", *_MEASURES),
        new.select("arrival_day", "month", "sales_amount", "quantity", none, none),
        _newly_counted(new, counted, "month", "order_number").select("arrival_day", "month", none, none, one, none),
        _newly_counted(new, counted, "month", "customer_key").select("arrival_day", "month", none, none, none, one)]
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    so_far = Window.partitionBy("month").orderBy(F.col("arrival_day").asc_nulls_first())  # one row per day
    by_day = (together.groupBy("arrival_day", "month").agg(*map(_sum, _MEASURES))
              .select("arrival_day", "month", *(F.sum(name).over(so_far).alias(name) for name in _MEASURES)).where("arrival_day is not null"))
    by_day = change.written(change.append(by_day, "gold", DAILY))
    newest = by_day.groupBy("month").agg(F.max_by(F.struct(*_MEASURES), "arrival_day").alias("newest")).select("month", "newest.*")

    bought = new.where("customer_key is not null").groupBy("customer_key").agg(
        _sum("sales_amount"), _sum("quantity"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    orders = _newly_counted(new, counted, "customer_key", "order_number").groupBy("customer_key").agg(F.count(one).alias("orders"))
    customers = change.read("gold", PER_CUSTOMER).join(bought.join(orders, "customer_key", "left"), "customer_key").withColumns({
        "order_count": F.col("order_count") + F.coalesce("orders", none),
        "total_amount": F.col("total_amount") + F.col("sales_amount"),
        "total_quantity": F.col("total_quantity") + F.col("quantity"),
        "first_order_date": F.least("first_order_date", "first"),
        "last_order_date": F.greatest("last_order_date", "last")})

    change.upsert(customers, "gold", PER_CUSTOMER, "customer_key")
    change.upsert(newest, "gold", MONTHLY, "month")
    change.append(_combinations(new), "gold", COUNTED)
