"""Streaming cleansing of arriving order lines, with resend removal.

Each micro-batch is handled by a ``foreachBatch`` sink:

1. the raw lines of the batch are counted per arrival day (arrival log);
2. copies of one line inside the batch are reduced to the earliest arrival;
3. lines already stored (a resend, however late) are removed by an anti join
   on the line identity, reading only the order-month partitions the batch
   touches;
4. the new clean lines are appended, and the order-month revenue table and
   the arrival-day counter table are recomputed for the partitions the batch
   touched;
5. the epoch is recorded as applied.

A replayed epoch (after a crash) finds its already-stored lines through the
same anti join, so every line is stored once; the derived tables are
recomputed from stored lines and overwritten, so they never double count.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import month_start, parse_compact_date
from tessera.plans.incremental import line_key
from tessera.plans.silver import sales_rules
from tessera.schemas import SALES_COLUMNS
from tessera.streaming.common import EpochLog, path_exists, run_available

SILVER_STREAM_COLUMNS = SALES_COLUMNS + ["received_at"]
_NO_MONTH = -1  # order_bucket of lines whose order date does not parse


def _order_bucket(order_date) -> F.Column:
    return F.coalesce((F.year(order_date) * 100 + F.month(order_date)).cast("int"),
                      F.lit(_NO_MONTH))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Every distinct raw line once, with its earliest arrival.

    Grouping by the columns themselves needs no sort, and each task drops its
    copies before the shuffle.
    """
    return rows.groupBy(*SALES_COLUMNS).agg(F.min("received_at").alias("received_at"))


def not_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``lines`` whose ``line_key`` isn't among those of ``stored``.

    Many stored keys are shuffled for few new lines, so they go as bytes, which
    take half the room of their text.
    """
    keys = stored.select(F.unhex("line_key").alias("_stored"))
    return lines.join(keys, F.unhex("line_key") == F.col("_stored"), "left_anti")


class SalesStream:
    """Stored clean sales fed by a stream of arriving lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.lines = f"{self.root}/lines"
        self.arrivals = f"{self.root}/arrival_log"
        self.monthly_path = f"{self.root}/monthly_revenue"
        self.daily_path = f"{self.root}/daily_arrivals"
        self.epochs = EpochLog(spark, f"{self.root}/_epochs")
        self.checkpoint = f"{self.root}/_checkpoint"
        self._has_lines = False

    def start(self, arrivals: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (arrivals.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, arrivals: DataFrame) -> None:
        """Process everything available now, then stop."""
        run_available(self.start(arrivals))

    def process(self, batch: DataFrame, epoch: int, force: bool = False) -> None:
        """Apply one micro-batch; an epoch already recorded is skipped unless ``force``."""
        if not force and self.epochs.done(epoch):
            return
        self._apply(batch, epoch)
        self.epochs.mark(epoch)

    def _apply(self, rows: DataFrame, epoch: int) -> None:
        spark = self.spark
        # Lines per arrival day and order month of the batch (a few values), from two columns.
        touched = (rows.groupBy(F.to_date("received_at").alias("arrival_day"),
                                _order_bucket(parse_compact_date(F.col("sls_order_dt"))).alias("b"))
                   .count().collect())
        buckets = sorted({r["b"] for r in touched})
        received = Counter()
        for r in touched:
            received[r["arrival_day"]] += r["count"]
        days = sorted(received)
        (spark.createDataFrame([(day, received[day], epoch) for day in days],
                               "arrival_day date, lines_received long, epoch int").coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.arrivals))
        clean = sales_rules(first_arrivals(rows), extra=(
            "received_at", F.to_date("received_at").alias("arrival_day"), line_key().alias("line_key"))) \
            .withColumn("order_bucket", _order_bucket(F.col("sls_order_dt")))
        self._has_lines = self._has_lines or path_exists(spark, self.lines)
        if self._has_lines:
            stored = spark.read.parquet(self.lines) \
                .where(F.col("order_bucket").isin(*buckets))
            clean = not_stored(clean, stored)
        # Lines of an order month are gathered into few files; a large month is split.
        (clean.withColumn("epoch", F.lit(epoch)).hint("rebalance", "order_bucket")
         .write.mode("append").partitionBy("order_bucket", "epoch").parquet(self.lines))
        self._refresh_monthly(buckets)
        self._refresh_daily(days)

    def _refresh_monthly(self, buckets: list[int]) -> None:
        if not buckets:
            return
        lines = self.spark.read.parquet(self.lines).where(F.col("order_bucket").isin(*buckets))
        monthly = lines.groupBy("order_bucket").agg(
            F.first(month_start(F.col("sls_order_dt"))).alias("month"),
            F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("total_amount"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("sls_ord_num").alias("order_count"))
        (monthly.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_bucket").parquet(self.monthly_path))

    def _refresh_daily(self, days: list) -> None:
        if not days:
            return
        log = self.spark.read.parquet(self.arrivals).where(F.col("arrival_day").isin(*days))
        epochs = [r[0] for r in log.select("epoch").distinct().collect()]
        received = log.groupBy("arrival_day").agg(F.sum("lines_received").alias("lines_received"))
        new = (self.spark.read.parquet(self.lines)
               .where(F.col("epoch").isin(*epochs) & F.col("arrival_day").isin(*days))
               .groupBy("arrival_day").agg(
                   F.count(F.lit(1)).alias("new_lines"),
                   F.count_distinct("sls_ord_num").alias("order_count"),
                   F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0))
                   .alias("new_amount")))
        daily = received.join(new, "arrival_day", "left").select(
            "arrival_day", F.col("lines_received").cast("long"),
            (F.col("lines_received") - F.coalesce(F.col("new_lines"), F.lit(0))).cast("long")
            .alias("resent_lines"),
            F.coalesce(F.col("new_lines"), F.lit(0)).cast("long").alias("new_lines"),
            F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
            F.coalesce(F.col("new_amount"), F.lit(0)).cast("long").alias("new_amount"))
        (daily.withColumn("day", F.col("arrival_day").cast("string")).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.daily_path))

    # Results ------------------------------------------------------------------

    def silver(self) -> DataFrame:
        """Clean lines, one per distinct raw line, with the earliest arrival time."""
        return self.spark.read.parquet(self.lines).select(*SILVER_STREAM_COLUMNS)

    def monthly_revenue(self) -> DataFrame:
        """Per order month (NULL for unparsable dates): amount, lines, distinct orders."""
        return self.spark.read.parquet(self.monthly_path).select(
            "month", "total_amount", "line_count", "order_count")

    def daily_arrivals(self) -> DataFrame:
        """Per arrival day: lines received, resent, new, distinct new orders, new amount."""
        return self.spark.read.parquet(self.daily_path).select(
            "arrival_day", "lines_received", "resent_lines", "new_lines", "order_count",
            "new_amount")
