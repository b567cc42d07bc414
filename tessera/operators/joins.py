"""Lookup joins and orphan checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_lookup(df: DataFrame, lookup: DataFrame, left_key: Column | str, right_key: Column,
                columns: Sequence[str]) -> DataFrame:
    """Left-join ``lookup``'s ``columns`` onto ``df`` where the keys are equal.

    Keys are computed columns, so callers pass normalised forms (case, spaces).
    The name of a column of ``df`` will do as well; lookups one after another
    by the same named column shuffle ``df`` once.
    Unmatched rows keep NULLs; a repeated lookup key multiplies the row.
    Adaptive execution broadcasts a small lookup and splits hot keys of ``df``.
    """
    right = lookup.select(right_key.alias("_lookup_key"), *columns)
    if isinstance(left_key, str):
        return df.join(right, F.col(left_key) == F.col("_lookup_key"), "left").drop("_lookup_key")
    return (df.withColumn("_left_key", left_key)
            .join(right, F.col("_left_key") == F.col("_lookup_key"), "left")
            .drop("_left_key", "_lookup_key"))


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` is NULL or matches no dimension row."""
    keys = dim.select(F.col(key).alias("_dim_key")).where(F.col("_dim_key").isNotNull())
    return fact.join(keys, F.col(key) == F.col("_dim_key"), "left_anti")


def count_matches(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: Column,
                  name: str) -> DataFrame:
    """Add ``name``: how many ``lookup`` rows have an equal key (0 if none).

    The lookup is reduced to one row per key before joining, so a hot key
    never multiplies rows here.
    """
    counts = (lookup.select(right_key.alias("_k")).where(F.col("_k").isNotNull())
              .groupBy("_k").agg(F.count(F.lit(1)).alias(name)))
    return (df.withColumn("_lk", left_key)
            .join(counts, F.col("_lk") == F.col("_k"), "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
            .drop("_lk", "_k"))
