"""Streaming upsert of CRM customer changes into the clean customer table.

Each micro-batch is merged with ``CustomerMerge``: the newest version per id
is a maximum, so a resent change leaves the table unchanged. A micro-batch is
recorded together with the rows that it changes, and not merged again when it is
replayed. The final table equals the batch merge of the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.incremental import CustomerMerge


class CustomerUpserts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.merge = CustomerMerge(spark, f"{self.root}/table")
        self.checkpoint = f"{self.root}/_checkpoint"

    def initialize(self, extract: DataFrame) -> None:
        """Start from the clean table of the initial extract (only once)."""
        if not self.merge.store.snapshot():
            self.merge.initialize(extract)

    def start(self, changes: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (changes.writeStream
                  .foreachBatch(lambda batch, epoch: self.merge.apply_batch(batch, epoch))
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def table(self) -> DataFrame:
        return self.merge.table()
