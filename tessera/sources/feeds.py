"""Typed parsing of the raw CSV source feeds, line by line.

The feeds arrive as a table of text lines (file, line number, text).  A file
belongs to the bronze table named by its feed.  Line 1 of each file is a
header.  One trailing carriage return is removed and lines that are then
empty are ignored.  A data line splits at every comma (quotes are data) and
must give exactly the table's columns, in order; an empty field is NULL.
Integers are an optional minus and digits within the column's range, dates
are real ``yyyy-MM-dd`` dates, timestamps ``yyyy-MM-dd`` or
``yyyy-MM-dd HH:mm:ss``, text has at most 50 characters.  A line that breaks
a rule is rejected whole, with a reason.

Everything is a built-in expression over the lines, so the parse runs in
parallel over any number of files and lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import BRONZE, TABLE_ORDER, TEXT_WIDTH

# Feed name (matched case-insensitively inside the file path) -> bronze table.
FEEDS = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "cust_az12": "erp_cust_az12",
    "loc_a101": "erp_loc_a101",
    "px_cat_g1v2": "erp_px_cat_g1v2",
}

_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

STATUS_HEADER, STATUS_IGNORED, STATUS_LOADED, STATUS_REJECTED = (
    "header", "ignored", "loaded", "rejected")


def feed_table(file: Column) -> Column:
    """Bronze table of a feed file, NULL for an unknown feed."""
    low = F.lower(file)
    out = None
    for feed, table in FEEDS.items():
        cond = low.contains(feed)
        out = F.when(cond, F.lit(table)) if out is None else out.when(cond, F.lit(table))
    return out


def _field(i: int) -> Column:
    raw = F.col("_fields").getItem(i)
    return F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def _field_error(value: Column, field: T.StructField) -> Column:
    """Reason text when ``value`` (non-NULL text) is not valid for ``field``, else NULL."""
    t = field.dataType
    if isinstance(t, (T.IntegerType, T.LongType)):
        ok = value.rlike(_INTEGER) & value.try_cast(t).isNotNull()
        kind = "integer"
    elif isinstance(t, T.DateType):
        ok = value.rlike(_DATE) & value.try_cast(t).isNotNull()
        kind = "date"
    elif isinstance(t, T.TimestampNTZType):
        ok = value.rlike(_TIMESTAMP) & value.try_cast(t).isNotNull()
        kind = "timestamp"
    else:
        ok = F.length(value) <= TEXT_WIDTH
        kind = f"text over {TEXT_WIDTH} characters"
        return F.when(value.isNotNull() & ~ok, F.lit(f"{kind} in {field.name}"))
    return F.when(value.isNotNull() & ~ok, F.lit(f"bad {kind} in {field.name}"))


def _table_error(schema: T.StructType) -> Column:
    """First rule a data line of this table breaks, NULL when it loads."""
    n = len(schema.fields)
    count_error = F.when(F.size("_fields") != n, F.concat(
        F.lit("field count "), F.size("_fields").cast("string"), F.lit(f", expected {n}")))
    field_errors = [_field_error(_field(i), f) for i, f in enumerate(schema.fields)]
    return F.coalesce(count_error, *field_errors)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its target table, status and, when rejected, reason.

    Output columns: file, line_no, line, table_name, status, reason, _fields.
    """
    line = F.col("line")
    body = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(line)
    staged = lines.select("file", "line_no", "line",
                          feed_table(F.col("file")).alias("table_name"),
                          body.alias("_body"))
    staged = staged.withColumn("_fields", F.split("_body", ",", -1))
    error = None
    for table in TABLE_ORDER:
        e = _table_error(BRONZE[table])
        cond = F.col("table_name") == table
        error = F.when(cond, e) if error is None else error.when(cond, e)
    status = (F.when(F.col("table_name").isNull(), F.lit(STATUS_IGNORED))
              .when(F.col("line_no") == 1, F.lit(STATUS_HEADER))
              .when(F.col("_body") == "", F.lit(STATUS_IGNORED))
              .when(F.col("reason").isNotNull(), F.lit(STATUS_REJECTED))
              .otherwise(F.lit(STATUS_LOADED)))
    return (staged.withColumn("reason", error)
            .withColumn("status", status)
            .withColumn("reason", F.when(F.col("status") == STATUS_REJECTED, F.col("reason")))
            .select("file", "line_no", "line", "table_name", "status", "reason", "_fields"))


def typed_rows(classified: DataFrame, table: str, with_position: bool = False) -> DataFrame:
    """Accepted lines of ``table`` as typed rows in the table's column order."""
    schema = BRONZE[table]
    rows = classified.where((F.col("table_name") == table) & (F.col("status") == STATUS_LOADED))
    cols = [_field(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    position = [F.col("file"), F.col("line_no")] if with_position else []
    return rows.select(*position, *cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: file, line_no, line, table_name, reason."""
    return classified.where(F.col("status") == STATUS_REJECTED) \
        .select("file", "line_no", "line", "table_name", "reason")


def scan_feed(lines: DataFrame, table: str) -> DataFrame:
    """Typed scan of one feed: file, line_no and the table's columns per accepted line."""
    return typed_rows(classify_lines(lines), table, with_position=True)


def read_feed_lines(spark, path: str) -> DataFrame:
    """Read raw CSV feed files as (file, line_no, line) rows, in parallel.

    Lines are split on LF only, so a carriage return stays part of its line
    as the parsing rules expect.  Line numbers are exact even when a large
    file is split over many tasks: each task numbers the lines of its split,
    the splits' line counts (one small row per split) become offsets, and the
    tagged lines are written once to the scratch folder so that both passes
    see the same rows.
    """
    from pyspark.sql import Window

    from tessera.session import materialize

    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.spark_partition_id().alias("_part"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").alias("line")))
    tagged = materialize(raw, "feed-files")
    splits = tagged.groupBy("file", "_split").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_id").alias("_first"))
    before = Window.partitionBy("file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, ["file", "_split"])
            .select("file", (F.col("_off") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def read_feed(spark, path: str, table: str) -> DataFrame:
    """Typed rows of one bronze ``table`` from the CSV feed files under ``path``.

    Files are matched to tables by their feed name; lines that break a rule
    are left out here and can be listed with ``rejected_lines``.
    """
    return typed_rows(classify_lines(read_feed_lines(spark, path)), table)
