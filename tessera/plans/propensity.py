"""How likely each customer is to order again soon.

Every past date from which 90 known days follow can teach what customers with a
given history do next. The model is trained on several such dates, each looking
only at orders before it, and its probabilities are then adjusted on the latest
date, which it hasn't seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize, new_scratch_path

#: Days in which an order counts, and past dates to learn from, that far apart.
AHEAD, DATES = 90, 6


def histories(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer and date (``as_of`` and those before it) with orders up to then: what they were, and whether more came.

    Lines are reduced to one row per customer and day first, so a customer
    with a large share of all lines is no burden.
    """
    days = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < F.lit(as_of))) \
        .groupBy(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day")) \
        .agg(F.greatest(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("amount"))
    dates = F.array(*(F.lit(as_of - dt.timedelta(AHEAD * back)) for back in range(DATES + 1)))
    seen = days.withColumn("date", F.explode(dates)).where(F.col("day") < F.date_add("date", AHEAD))
    before, age = F.col("day") < F.col("date"), F.datediff("date", "day")

    def recent(within: int) -> Column:
        return F.log1p(F.count_if(before & (age <= within)).cast("double")).alias(f"orders_{within}")

    return seen.groupBy("customer_id", "date").agg(
        F.log1p(F.count_if(before).cast("double")).alias("orders"), recent(90), recent(365),
        F.log1p(F.min(F.when(before, age)).cast("double")).alias("days_since_last"),
        F.log1p(F.max(F.when(before, age)).cast("double")).alias("days_since_first"),
        F.log1p(F.coalesce(F.avg(F.when(before, F.col("amount"))), F.lit(0.0))).alias("mean_amount"),
        F.max(F.col("day") >= F.col("date")).cast("double").alias("ordered")).where("orders > 0")


def _fitted(rows: DataFrame, features: str) -> LogisticRegressionModel:
    """A model of ``ordered``, read back from storage.

    A model that was just fitted takes its training summary, and the session with
    it, along to every task. That fails once the session has observed a write.
    """
    path = new_scratch_path(rows.sparkSession, "purchase-model")
    LogisticRegression(featuresCol=features, labelCol="ordered", regParam=1e-4).fit(rows).save(path)
    return LogisticRegressionModel.load(path)


def purchase_propensity(sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``customer_id`` and ``probability`` of an order in the 90 days from ``as_of`` on, for customers with an earlier one.

    ``sales`` are clean order lines; the default date is the day after the last
    order. Where history shows no case of both outcomes, everyone gets the share
    of customers who ordered again, or 0 without any history.
    """
    if as_of is None:
        last = sales.agg(F.max("sls_order_dt")).first()[0]
        as_of = (last or dt.date(1970, 1, 1)) + dt.timedelta(1)
    rows = histories(sales, as_of)
    names = [name for name in rows.columns if name not in ("customer_id", "date", "ordered")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    rows = materialize(rows.select("customer_id", "date", "ordered", "features"), "purchase-histories")
    now, latest = F.lit(as_of), F.lit(as_of - dt.timedelta(AHEAD))
    outcomes = {row["latest"]: row for row in rows.where(F.col("date") < now).groupBy((F.col("date") == latest).alias("latest"))
                .agg(F.sum("ordered").alias("ordered"), F.count("*").alias("customers")).collect()}

    def mixed(part: bool) -> bool:
        return part in outcomes and 0 < outcomes[part]["ordered"] < outcomes[part]["customers"]

    current = rows.where(F.col("date") == now)
    if not mixed(False):
        ordered, customers = (sum(row[name] for row in outcomes.values()) for name in ("ordered", "customers"))
        return current.select("customer_id", F.lit(ordered / customers if customers else 0.0).alias("probability"))
    model = _fitted(rows.where(F.col("date") < latest), "features")
    scored = model.transform(current)
    if mixed(True):
        held_out = model.transform(rows.where(F.col("date") == latest)).select("ordered", F.col("rawPrediction").alias("score"))
        scored = _fitted(held_out, "score").transform(scored.select("customer_id", F.col("rawPrediction").alias("score")))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"))
