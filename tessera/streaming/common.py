"""Shared pieces of the streaming jobs: sources, run helpers, epoch markers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_EPOCH_SCHEMA = "epoch long, committed_at timestamp_ntz"


def file_stream(spark: SparkSession, landing: str, schema, max_files: int | None = None
                ) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:
        msg = str(exc)
        if "PATH_NOT_FOUND" in msg or "does not exist" in msg or "UNABLE_TO_INFER_SCHEMA" in msg:
            return False
        raise


class EpochLog:
    """Records which micro-batches a foreachBatch sink has fully applied."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._latest: int | None = None

    def _read_latest(self) -> int:
        try:
            row = self.spark.read.schema(_EPOCH_SCHEMA).json(self.path).agg(F.max("epoch")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return -1
            raise
        return -1 if row is None or row[0] is None else int(row[0])

    def done(self, epoch: int) -> bool:
        """Whether ``epoch`` was applied; epochs are applied in increasing order."""
        if self._latest is None:
            self._latest = self._read_latest()
        return epoch <= self._latest

    def mark(self, epoch: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(epoch, now)], _EPOCH_SCHEMA).coalesce(1) \
            .write.mode("append").json(self.path)
        self._latest = max(epoch, self._latest if self._latest is not None else -1)
