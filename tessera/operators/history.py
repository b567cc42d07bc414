"""Version history: newest row per key, validity intervals, current rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import neighbours_in_group


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns hold a NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def earlier_first(time: Column) -> Column:
    """An order column in which earlier times are greater, whatever the session's time zone."""
    return F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz") - time


def latest_per_key(df: DataFrame, key: str, newest_first: Sequence[str]) -> DataFrame:
    """Keep one whole row per ``key``: the greatest by ``newest_first``.

    ``newest_first`` lists the columns that decide, most significant first; a
    NULL loses to any value.  Rows tied on all of them are decided by the
    remaining columns, so the choice is reproducible.  This is an aggregation
    (max of a struct), not a window: each task reduces its rows per key before
    the shuffle, so a key with a huge number of versions costs no more than
    any other.
    """
    rest = [c for c in df.columns if c != key and c not in newest_first]
    ordered = list(newest_first) + rest
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(F.col(key), *[F.col(f"_best.{c}").alias(c) for c in ordered])
            .select(*df.columns))


def close_validity_intervals(df: DataFrame, partition: Column, start: str, end: str,
                             tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Recompute each version's end from the next version's start.

    Versions of one ``partition`` value are ordered by ``start`` (then the
    tie-breakers); a version ends the day before the next one starts and the
    last one stays open (NULL).  The source end value is discarded.  ``start``
    may be a timestamp; the end is a date.  The next start is found through
    global positions, so a key with a huge history is spread over many tasks.
    """
    order = [F.col(start).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tie_breakers]]
    cols = df.columns
    with_next = neighbours_in_group(df, partition, order, start, lead="_next_start",
                                    label="validity")
    return with_next.withColumn(end, F.date_sub(F.col("_next_start").cast("date"), 1)) \
        .select(*cols)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keep the open versions (NULL end)."""
    return df.where(F.col(end).isNull())
