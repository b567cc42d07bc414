"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.cleanse import conform
from tessera.schemas import BRONZE, TABLE_ORDER


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet``; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str,
                names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The six typed source tables, fitted to their declared column order and types.

    Text width is enforced where raw text arrives (the CSV feeds, which set
    over-long lines aside); already-typed extracts are taken as they are.
    """
    return {name: conform(read_table(spark, folder, name), BRONZE[name], text_width=None)
            for name in (names or TABLE_ORDER)}
