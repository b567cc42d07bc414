"""Global positions and running totals over a total order, computed in parallel.

A window with an ORDER BY and no PARTITION BY puts every row into one task.
Here the rows are range-partitioned on the sort key instead, each range is
sorted locally, and every row gets its index inside its range.  The tagged
rows are written once to the scratch folder (range bounds are sampled, so two
evaluations could cut the ranges differently).  Per-range counts and sums,
one small row per range, become offsets that are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

_PART = "_range_id"
_LOCAL = "_range_pos"
_LOW_BITS = 1 << 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _tag_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    # A random last sort key lets the range partitioner split rows that are
    # equal in every order column (a large group of copies); only such
    # indistinguishable rows are reordered by it.
    ordered = [*order, F.col("_tie")]
    return (df.withColumn("_tie", F.rand(42))
            .repartitionByRange(*ordered)
            .sortWithinPartitions(*ordered)
            .drop("_tie")
            .withColumn(_PART, F.spark_partition_id())
            .withColumn(_LOCAL, F.monotonically_increasing_id()
                        - F.col(_PART).cast("long") * F.lit(_LOW_BITS)))


def with_positions(df: DataFrame, order: Sequence[Column], position: str,
                   running_sums: dict[str, Column] | None = None,
                   label: str = "positions", with_totals: bool = False) -> DataFrame:
    """Add ``position`` (1..N, gap-free) in the total order ``order``.

    ``running_sums`` maps output names to columns whose inclusive running sum
    along the same order is wanted; with ``with_totals`` each row also gets
    the grand total of each, as ``{name}_total``.  Rows tied on every order column get
    distinct positions in an unspecified order, so pass a total order when
    the numbering must be reproducible.
    """
    running_sums = running_sums or {}
    tagged = _tag_ranges(df, order)
    if running_sums:
        # Inclusive running sum inside each range; the exchange on the range
        # id is balanced because the ranges are.
        w_local = Window.partitionBy(_PART).orderBy(_LOCAL) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for name, col in running_sums.items():
            tagged = tagged.withColumn(f"_local_{name}", F.sum(col.cast("long")).over(w_local))
    tagged = materialize(tagged, label)

    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(col.cast("long")).alias(f"_tot_{name}") for name, col in running_sums.items()]
    per_range = tagged.groupBy(_PART).agg(*aggs)
    # One row per range: a single-partition window here is bounded by the
    # number of ranges, not by the data.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
          for name in running_sums],
        *[F.coalesce(F.sum(f"_tot_{name}").over(Window.partitionBy()), F.lit(0))
          .alias(f"{name}_total") for name in (running_sums if with_totals else {})])
    # The offsets hold one row per range, at most the number of shuffle
    # partitions, so broadcasting them is bounded by configuration, not data.
    out = tagged.join(F.broadcast(offsets), _PART)
    out = out.withColumn(position, F.col("_off_n") + F.col(_LOCAL) + 1)
    for name in running_sums:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_local_{name}"))
    drop = [_PART, _LOCAL, "_off_n"] + [f"_off_{n}" for n in running_sums] \
        + [f"_local_{n}" for n in running_sums]
    return out.drop(*drop)


def assign_surrogate_key(df: DataFrame, key: str, order: Sequence[Column],
                         label: str = "surrogate-key") -> DataFrame:
    """Put a gap-free ``key`` (1..N, bigint) in front of the columns of ``df``.

    The numbering follows ``order``; it is the same on any number of
    partitions when ``order`` is total.
    """
    cols = df.columns
    out = with_positions(df, order, key, label=label)
    return out.select(F.col(key).cast("long").alias(key), *cols)


def neighbours_in_group(df: DataFrame, group: Column, order: Sequence[Column],
                        value: str, lead: str | None = None, lag: str | None = None,
                        rank: str | None = None, label: str = "neighbours") -> DataFrame:
    """Next and previous ``value`` within each group, and the row's rank in its group.

    Equivalent to ``lead``/``lag``/``row_number`` over a window partitioned
    by ``group`` and ordered by ``order``, but a group of any size is spread
    over tasks: rows are cut into ranges by (group, order), neighbours are
    found inside each range, and those across a border come from a table with
    one row per range.  NULL groups form one group, as in a window.
    """
    tagged = materialize(_tag_ranges(df.withColumn("_grp", group),
                                     [F.col("_grp").asc_nulls_first(), *order]), label)
    # One row per range: its first and last row, and those of the ranges beside it.
    entry = F.struct(F.col("_grp").alias("grp"), F.col(value).alias("value"))
    by_range = Window.orderBy(_PART)
    ends = tagged.groupBy(_PART).agg(F.min_by(entry, _LOCAL).alias("_first"), F.max_by(entry, _LOCAL).alias("_last"))
    borders = ends.select(_PART, "_first", "_last", F.lead("_first").over(by_range).alias("_after"),
                          F.lag("_last").over(by_range).alias("_before"))
    out = tagged.join(F.broadcast(borders.select(_PART, "_after", "_before")), _PART)
    inside = Window.partitionBy(_PART).orderBy(_LOCAL)
    for name, near in ((lead, F.coalesce(F.lead(entry).over(inside), F.col("_after"))),
                       (lag, F.coalesce(F.lag(entry).over(inside), F.col("_before")))):
        if name:
            out = out.withColumn("_near", near).withColumn(
                name, F.when(F.col("_near.grp").eqNullSafe(F.col("_grp")), F.col("_near.value"))).drop("_near")
    if rank:
        # Only a range's first and last group can go on in other ranges: two rows per range at most.
        sizes = tagged.groupBy(_PART, "_grp").agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.partitionBy("_grp").orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
        carried = sizes.join(F.broadcast(borders.select(_PART, "_first", "_last")), _PART) \
            .where(F.col("_grp").eqNullSafe(F.col("_first.grp")) | F.col("_grp").eqNullSafe(F.col("_last.grp"))) \
            .select(F.col(_PART).alias("_p"), F.col("_grp").alias("_g"), F.sum("_n").over(earlier).alias("_carried"))
        start = F.min(_LOCAL).over(Window.partitionBy(_PART, "_grp"))
        out = out.withColumn("_start", start) \
            .join(F.broadcast(carried), (F.col(_PART) == F.col("_p")) & F.col("_grp").eqNullSafe(F.col("_g")), "left") \
            .withColumn(rank, (F.col(_LOCAL) - F.col("_start") + 1 + F.coalesce("_carried", F.lit(0))).cast("int"))
    added = [name for name in (lead, lag, rank) if name]
    return out.select(*(name for name in df.columns if name not in added), *added)


def carried_forward(df: DataFrame, group: Column, order: Sequence[Column], value: Column, name: str,
                    label: str = "carried") -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the group up to and including each row.

    Equivalent to ``last`` over a window, but a group of any size is spread over
    tasks: ranges of rows are filled one by one, and each starts with what the
    ranges before it ended with, for which one row per range is kept.
    """
    held = F.when(F.col("_value").isNotNull(), F.struct(F.col("_grp").alias("grp"), F.col("_value").alias("value")))
    tagged = materialize(_tag_ranges(df.withColumn("_grp", group).withColumn("_value", value),
                                     [F.col("_grp").asc_nulls_first(), *order]), label)
    ends = tagged.groupBy(_PART).agg(F.max_by(held, F.when(held.isNotNull(), F.col(_LOCAL))).alias("_end"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(_PART, F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    up_to_here = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.last(held, ignorenulls=True).over(up_to_here), F.col("_start"))
    return (tagged.join(F.broadcast(starts), _PART).withColumn("_last", last)
            .withColumn(name, F.when(F.col("_last.grp").eqNullSafe(F.col("_grp")), F.col("_last.value")))
            .select(*(column for column in df.columns if column != name), name))
