"""Stateless alert streams over arriving order lines.

Both flag lines as they arrive and append them to a Parquet sink whose commit
log makes the output exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.dates import parse_compact_date
from tessera.functions.text import key_norm
from tessera.operators.history import current_versions
from tessera.session import materialize

DEFAULT_MAX_DELAY_DAYS = 7


def late_lines(arrivals: DataFrame, max_delay_days: int = DEFAULT_MAX_DELAY_DAYS) -> DataFrame:
    """Lines received more than ``max_delay_days`` after their (parsable) order date."""
    order_date = parse_compact_date(F.col("sls_order_dt"))
    delay = F.datediff(F.to_date("received_at"), order_date)
    return (arrivals.select("sls_ord_num", "sls_prd_key", "sls_cust_id",
                            order_date.alias("order_date"), "received_at",
                            delay.cast("int").alias("delay_days"))
            .where(F.col("order_date").isNotNull() & (F.col("delay_days") > max_delay_days)))


def orphan_alerts(arrivals: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose customer is no clean customer or whose product has no current version.

    ``customers`` and ``products`` are the clean (silver) tables.  They are
    reduced to distinct keys and written once to the scratch folder, so every
    micro-batch joins against a stored key set instead of recomputing the
    clean tables.
    """
    cust_ids = materialize(
        customers.select(F.col("cst_id").alias("_cid")).where(F.col("_cid").isNotNull())
        .distinct().withColumn("_known_c", F.lit(True)), "alert-customer-ids")
    prod_keys = materialize(
        current_versions(products, "prd_end_dt").select(key_norm(F.col("prd_key")).alias("_pk"))
        .where(F.col("_pk").isNotNull()).distinct().withColumn("_known_p", F.lit(True)),
        "alert-product-keys")
    flagged = (arrivals
               .join(cust_ids, F.col("sls_cust_id") == F.col("_cid"), "left")
               .join(prod_keys, key_norm(F.col("sls_prd_key")) == F.col("_pk"), "left")
               .select("sls_ord_num", "sls_prd_key", "sls_cust_id", "received_at",
                       F.col("_known_c").isNull().alias("unknown_customer"),
                       F.col("_known_p").isNull().alias("unknown_product")))
    return flagged.where(F.col("unknown_customer") | F.col("unknown_product"))


def to_parquet_sink(stream: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files, exactly once through the sink's commit log."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
